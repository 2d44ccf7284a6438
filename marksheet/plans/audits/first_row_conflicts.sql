WITH sheets AS MATERIALIZED ({{cleaned_sheets}}),
cells AS (
    FROM (
        SELECT 'school' AS entity, unitate_siiir AS entity_key, stack_no, mediu_candidat,
            CASE WHEN ltrim(unitate_sirues, '0') = '' THEN '0' ELSE ltrim(unitate_sirues, '0') END
                AS unitate_sirues
        FROM sheets
        WHERE unitate_siiir IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (unitate_sirues, mediu_candidat))
    UNION ALL
    SELECT 'candidate', cod_unic_candidat::VARCHAR, stack_no, column_name, cell
    FROM sheets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        sex, forma_de_invatamant, clasa, promotie, limba_moderna, unitate_siiir, specializare, profil, fileira
    ))
),
compared AS (
    SELECT
        *,
        first_value(cell) OVER (PARTITION BY entity, entity_key, column_name ORDER BY stack_no) AS kept_value,
        count(cell) OVER (PARTITION BY entity, entity_key, column_name, cell) AS frequency
    FROM cells
)
SELECT
    entity, entity_key, column_name, kept_value,
    first(cell ORDER BY frequency DESC, cell) AS usual_value,
    count(cell) FILTER (cell IS DISTINCT FROM kept_value) AS differing_rows
FROM compared
GROUP BY ALL
HAVING differing_rows > 0
