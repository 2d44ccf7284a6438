WITH numbered AS (
    SELECT
        *,
        id IS NULL
            OR table_name IN ('schools', 'exam_subjects', 'exam_results') AND cells[2] IS NULL
            OR table_name = 'exam_subjects' AND cells[3] IS NULL AS missing,
        row_number() OVER (PARTITION BY table_name, cells) AS copy_no
    FROM ({{stored_rows}})
),
alone AS (
    SELECT table_name, id, cells, CASE
        WHEN missing THEN 'missing_value'
        WHEN copy_no > 1 THEN 'copy'
        WHEN count(*) FILTER (NOT missing AND copy_no = 1) OVER (PARTITION BY table_name, id) > 1
            OR table_name = 'schools'
            AND count(*) FILTER (NOT missing AND copy_no = 1) OVER (PARTITION BY table_name, cells[2]) > 1
        THEN 'key_conflict'
        ELSE 'kept' END AS outcome
    FROM numbered
),
dimension_ids AS (SELECT table_name || id FROM alone WHERE outcome = 'kept'),
with_candidates AS (
    SELECT * REPLACE (CASE
        WHEN table_name = 'candidates' AND outcome = 'kept' AND (
            cells[7] IS NOT NULL AND 'schools' || cells[7] NOT IN (FROM dimension_ids)
            OR cells[8] IS NOT NULL AND 'specializations' || cells[8] NOT IN (FROM dimension_ids)
        ) THEN 'orphan' ELSE outcome END AS outcome)
    FROM alone
),
parent_ids AS (SELECT table_name || id FROM with_candidates WHERE outcome = 'kept'),
with_results AS (
    SELECT * REPLACE (CASE
        WHEN table_name = 'exam_results' AND outcome = 'kept' AND (
            'candidates' || cells[2] NOT IN (FROM parent_ids)
            OR cells[3] IS NOT NULL AND 'exam_subjects' || cells[3] NOT IN (FROM parent_ids)
            OR cells[4] IS NOT NULL AND 'exam_subjects' || cells[4] NOT IN (FROM parent_ids)
            OR cells[5] IS NOT NULL AND 'exam_subjects' || cells[5] NOT IN (FROM parent_ids)
            OR cells[6] IS NOT NULL AND 'exam_subjects' || cells[6] NOT IN (FROM parent_ids)
        ) THEN 'orphan' ELSE outcome END AS outcome)
    FROM with_candidates
)
SELECT table_name, outcome, count(*) AS row_count
FROM with_results
GROUP BY ALL
