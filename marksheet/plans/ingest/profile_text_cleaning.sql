WITH sheets AS (
    SELECT *, true AS counts FROM ({{stack_session_sheets}})
    UNION ALL BY NAME
    SELECT unnest(['iunie_2025', 'sesiunea2_2025']) AS exam_session, false AS counts
),
cells AS (
    SELECT exam_session, column_name, counts, raw, trim(raw, {{white_space}}) AS stripped
    FROM sheets UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({{text_columns}}))
)
SELECT
    exam_session,
    column_name,
    count(*) FILTER (counts AND raw IS NULL) AS null_cells,
    count(*) FILTER (stripped = '') AS blank_cells,
    count(*) FILTER (stripped <> '' AND stripped <> raw) AS padded_cells,
    count(*) FILTER (stripped <> '' AND stripped = raw) AS clean_cells,
    count(DISTINCT raw) AS distinct_before,
    count(DISTINCT nullif(stripped, '')) AS distinct_after,
    max(strlen(nullif(stripped, ''))) AS max_bytes
FROM cells
GROUP BY ALL
