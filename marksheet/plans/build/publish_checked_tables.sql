WITH subject_ids AS (SELECT subject_id FROM exam_subjects WHERE subject_id IS NOT NULL),
judged AS (
    SELECT 'schools' AS table_name, school_id AS id,
        siiir_code IS NULL
        OR count(*) OVER (PARTITION BY translate(siiir_code, '“”„‘’', '"""''''')) > 1 AS bad
    FROM schools
    UNION ALL SELECT 'specializations', specialization_id, false FROM specializations
    UNION ALL SELECT 'exam_subjects', subject_id, exam_code IS NULL OR subject_name IS NULL FROM exam_subjects
    UNION ALL SELECT 'candidates', candidate_id,
        school_id IS NOT NULL AND NOT EXISTS (FROM schools s WHERE s.school_id = c.school_id)
        OR specialization_id IS NOT NULL
            AND NOT EXISTS (FROM specializations s WHERE s.specialization_id = c.specialization_id)
    FROM candidates c
    UNION ALL SELECT 'exam_results', exam_result_id,
        NOT EXISTS (FROM candidates c WHERE c.candidate_id = r.candidate_id)
        OR subject_ea_id IS NOT NULL AND subject_ea_id NOT IN (FROM subject_ids)
        OR subject_eb_id IS NOT NULL AND subject_eb_id NOT IN (FROM subject_ids)
        OR subject_ec_id IS NOT NULL AND subject_ec_id NOT IN (FROM subject_ids)
        OR subject_ed_id IS NOT NULL AND subject_ed_id NOT IN (FROM subject_ids)
    FROM exam_results r
),
bad AS (
    FROM judged QUALIFY bad OR id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1
)
SELECT
    tabela AS table_name,
    total AS row_count,
    (SELECT count(*) FROM bad WHERE bad.table_name = tabela) AS bad_rows,
    NOT EXISTS (FROM bad) AS published
FROM ({{table_counts}})
