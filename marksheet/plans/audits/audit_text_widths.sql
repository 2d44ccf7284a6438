WITH declared (table_name, width, names) AS (
    VALUES
        ('schools', 50, ['siiir_code', 'sirues_code']),
        ('schools', 100, ['residency_area']),
        ('specializations', 500, ['specialization_name']),
        ('specializations', 100, ['profile', 'track']),
        ('exam_subjects', 10, ['exam_code']),
        ('exam_subjects', 500, ['subject_name']),
        ('candidates', 10, ['sex']),
        ('candidates', 20, ['promotion_year']),
        ('candidates', 100, ['education_form']),
        ('candidates', 200, ['class', 'modern_language']),
        ('exam_results', 10, ['contest_ea', 'contest_eb', 'contest_ec', 'contest_ed']),
        ('exam_results', 50, ['exam_session']),
        ('exam_results', 100, ['status_ea', 'status_eb', 'status_ec', 'status_ed', 'final_status'])
),
cells AS (
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            FROM schools UNION ALL BY NAME FROM specializations UNION ALL BY NAME FROM exam_subjects
            UNION ALL BY NAME FROM candidates UNION ALL BY NAME FROM exam_results
        )
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    width::BIGINT AS width,
    count(*) FILTER (strlen(cell) > width) AS over_in_bytes,
    count(*) FILTER (length(cell) > width) AS over_in_chars,
    max(strlen(cell)) AS max_bytes
FROM (SELECT table_name, width, unnest(names) AS column_name FROM declared)
LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name, width
