WITH cells AS (
    SELECT
        row_no, name, trim(raw, {{white_space}}) AS cell,
        regexp_full_match(
            cell,
            CASE WHEN name IN ('cod_unic_candidat', 'punctaj_digitale')
                THEN '[+-]?[0-9]{1,18}(\.0+)?' ELSE '[+-]?[0-9]{1,18}(\.[0-9]+)?' END
        ) AS fits
    FROM untyped_sheet UNPIVOT INCLUDE NULLS (
        raw FOR name IN (COLUMNS('^(cod_unic_candidat|nota_.*|punctaj_digitale|medie)$'))
    )
),
numbers AS (
    SELECT
        row_no,
        map(list(name), list(CASE WHEN fits THEN cell END)) AS number,
        coalesce(list(name ORDER BY name) FILTER (NOT fits AND lower(cell) NOT IN ('', 'nan')), [])
            AS bad_columns
    FROM cells
    GROUP BY row_no
)
SELECT
    row_no,
    text.* EXCLUDE (row_no),
    string_split(number['cod_unic_candidat'], '.')[1]::BIGINT AS cod_unic_candidat,
    string_split(number['punctaj_digitale'], '.')[1]::BIGINT AS punctaj_digitale,
    number['nota_ea']::DOUBLE AS nota_ea,
    number['nota_eb']::DOUBLE AS nota_eb,
    number['nota_ec']::DOUBLE AS nota_ec,
    number['nota_ed']::DOUBLE AS nota_ed,
    number['nota_contestatie_ea']::DOUBLE AS nota_contestatie_ea,
    number['nota_contestatie_eb']::DOUBLE AS nota_contestatie_eb,
    number['nota_contestatie_ec']::DOUBLE AS nota_contestatie_ec,
    number['nota_contestatie_ed']::DOUBLE AS nota_contestatie_ed,
    number['medie']::DOUBLE AS medie,
    bad_columns,
    number['cod_unic_candidat'] IS NOT NULL AS accepted
FROM (SELECT row_no, {{text_columns}} FROM untyped_sheet) AS text
JOIN numbers USING (row_no)
