WITH gaps AS (
    SELECT
        unitate_siiir AS siiir_code, nota_ed, (nota_ea + nota_ec) / 2 AS other, nota_ed - other AS gap,
        avg(gap) OVER () AS national, stddev_pop(gap) OVER () AS spread
    FROM ({{cleaned_june_sheet}})
    WHERE unitate_siiir IS NOT NULL AND COLUMNS('^nota_e[acd]$') BETWEEN 1 AND 10
)
SELECT
    siiir_code, count(*) AS results, avg(nota_ed) AS mean_elective, avg(other) AS mean_other,
    3 * spread / sqrt(count(*)) AS allowed_gap,
    CASE
        WHEN avg(gap) - national > allowed_gap THEN 'high'
        WHEN national - avg(gap) > allowed_gap THEN 'low'
        ELSE 'usual' END AS flag
FROM gaps
GROUP BY siiir_code, national, spread
