WITH declared (table_name, column_name) AS (
    SELECT 'candidates', unnest(['school_id', 'specialization_id'])
    UNION ALL
    SELECT 'exam_results',
        unnest(['candidate_id', 'subject_ea_id', 'subject_eb_id', 'subject_ec_id', 'subject_ed_id'])
)
SELECT
    table_name,
    column_name,
    count(pointer) AS checked_rows,
    count(pointer) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT pointer) FILTER (NOT found) AS missing_ids
FROM declared
LEFT JOIN ({{foreign_key_values}}) USING (table_name, column_name)
GROUP BY ALL
