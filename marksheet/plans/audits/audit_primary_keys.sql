SELECT table_name, id AS key_value, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM ({{stored_rows}})
GROUP BY table_name, id
HAVING count(*) > 1 OR id IS NULL
