WITH all_schools AS MATERIALIZED (
    SELECT school_id, siiir_code FROM schools
    UNION ALL
    SELECT (SELECT coalesce(max(school_id), 0) FROM schools) + row_number() OVER (ORDER BY n.school_id),
        siiir_code
    FROM ({{build_schools}}) n
    ANTI JOIN (FROM schools WHERE school_id IS NOT NULL) USING (siiir_code)
    WHERE siiir_code IS NOT NULL
),
all_specializations AS MATERIALIZED (
    FROM specializations
    UNION ALL
    SELECT
        (SELECT coalesce(max(specialization_id), 0) FROM specializations)
            + row_number() OVER (ORDER BY place),
        specializare, profil, fileira
    FROM ({{build_specializations}}) AS n (place, specializare, profil, fileira)
    ANTI JOIN specializations ON specialization_id IS NOT NULL AND {{same_specialization}}
),
subjects AS MATERIALIZED (
    FROM exam_subjects
    UNION ALL
    SELECT
        (SELECT coalesce(max(subject_id), 0) FROM exam_subjects) + row_number() OVER (ORDER BY n.subject_id),
        exam_code, subject_name
    FROM ({{build_exam_subjects}}) n
    ANTI JOIN (FROM exam_subjects WHERE subject_id IS NOT NULL) USING (exam_code, subject_name)
)
SELECT
    (SELECT coalesce(max(exam_result_id), 0) FROM exam_results) + stack_no AS exam_result_id,
    exam_session,
    cod_unic_candidat AS candidate_id,
    NOT EXISTS (FROM candidates c WHERE c.candidate_id = cod_unic_candidat) AS new_candidate,
    (SELECT min(school_id) FROM all_schools WHERE siiir_code = unitate_siiir) AS school_id,
    (SELECT min(specialization_id) FROM all_specializations WHERE {{same_specialization}})
        AS specialization_id,
    {{subject_ids}}
FROM ({{cleaned_sheets}})
