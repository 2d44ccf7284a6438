-- Every foreign key of every row, and whether a parent row has that id.
WITH pointers AS (
    SELECT 'candidates' AS table_name, row_id, column_name, pointer
    FROM (SELECT candidate_id AS row_id, school_id, specialization_id FROM candidates)
    UNPIVOT INCLUDE NULLS (pointer FOR column_name IN (school_id, specialization_id))
    UNION ALL
    SELECT 'exam_results', exam_result_id, column_name, pointer
    FROM exam_results
    UNPIVOT INCLUDE NULLS (pointer FOR column_name IN (candidate_id, COLUMNS('^subject_')))
)
SELECT
    *,
    EXISTS (
        FROM ({{stored_rows}}) AS parent
        WHERE parent.id = pointer AND parent.table_name = CASE column_name
            WHEN 'school_id' THEN 'schools'
            WHEN 'specialization_id' THEN 'specializations'
            WHEN 'candidate_id' THEN 'candidates'
            ELSE 'exam_subjects' END
    ) AS found
FROM pointers
