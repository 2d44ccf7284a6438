WITH cells AS (
    SELECT
        row_no,
        [cod_unic_candidat::VARCHAR] AS code,
        [unitate_siiir, clasa, observatii] AS texts,
        list_transform(
            [nota_ea, medie, (status = 'Promovat')::INTEGER],
            lambda x: coalesce(regexp_replace(nullif(x, 'NaN')::VARCHAR, '\.0$', ''), 'NULL')
        ) AS numbers
    FROM june_sheet
)
SELECT
    row_no,
    '(' || array_to_string(code || list_transform(texts, lambda x: coalesce(
        '''' || replace(translate(x, '“”„‘’', '"""'''''), '''', '''''') || '''', 'NULL'
    )) || numbers, ', ') || ')' AS sqlite_tuple,
    '(' || array_to_string(code || list_transform(texts, lambda x: coalesce(
        '''' || regexp_replace(x, '[''"“”„‘’]', '''''', 'g') || '''', 'NULL'
    )) || numbers, ', ') || ')' AS oracle_tuple
FROM cells
