SELECT table_name, column_name, row_id, pointer AS missing_id
FROM ({{foreign_key_values}})
WHERE NOT found AND (pointer IS NOT NULL OR column_name = 'candidate_id')
