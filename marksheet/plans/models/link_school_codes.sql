WITH RECURSIVE codes AS MATERIALIZED (
    SELECT DISTINCT unitate_siiir AS code, ltrim(unitate_sirues, '0') AS second_code
    FROM ({{cleaned_sheets}})
    WHERE unitate_siiir IS NOT NULL
),
links AS (SELECT DISTINCT a.code AS one, b.code AS other FROM codes a JOIN codes b USING (second_code)),
reach (siiir_code, reached) AS (
    SELECT code, code FROM codes
    UNION
    SELECT siiir_code, other FROM reach JOIN links ON one = reached
)
SELECT siiir_code, min(reached) AS group_code, count(*) AS group_size
FROM reach
GROUP BY siiir_code
