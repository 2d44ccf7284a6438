-- NaN is recognised by its text, because DuckDB's isnan() can miss it in Parquet files.
SELECT
    row_number() OVER (ORDER BY exam_session, row_no) AS stack_no,
    COLUMNS(lambda name: name NOT SIMILAR TO 'nota_.*|medie'),
    if(COLUMNS('^(nota_.*|medie)$')::VARCHAR LIKE '%nan', NULL, COLUMNS('^(nota_.*|medie)$'))
FROM (
    SELECT 'iunie_2025' AS exam_session, * FROM june_sheet
    UNION ALL BY NAME
    SELECT 'sesiunea2_2025' AS exam_session, * REPLACE (unitate_sirues::VARCHAR AS unitate_sirues)
    FROM second_sheet
)
