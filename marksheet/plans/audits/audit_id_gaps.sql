SELECT
    table_name,
    lag(id, 1, 0) OVER (PARTITION BY table_name ORDER BY id) + 1 AS gap_start,
    id - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_ids
FROM (SELECT DISTINCT table_name, id FROM ({{stored_rows}}) WHERE id >= 1 AND table_name <> 'candidates')
QUALIFY missing_ids > 0
