WITH last_year AS (
    SELECT siiir_code, results, passed FROM ({{school_ranking}}) WHERE exam_session = 'iunie_2024'
),
this_year AS (
    SELECT unitate_siiir AS siiir_code, count(*) AS results, count(*) FILTER (status = 'Promovat') AS passed
    FROM ({{cleaned_june_sheet}})
    WHERE unitate_siiir IS NOT NULL
    GROUP BY ALL
)
SELECT
    siiir_code,
    coalesce(o.results, 0) AS old_results,
    coalesce(n.results, 0) AS new_results,
    o.passed / o.results AS old_pass_rate,
    n.passed / n.results AS new_pass_rate,
    CASE
        WHEN o.results IS NULL THEN 'new'
        WHEN n.results IS NULL THEN 'gone'
        WHEN n.passed * o.results > o.passed * n.results THEN 'up'
        WHEN n.passed * o.results < o.passed * n.results THEN 'down'
        ELSE 'same' END AS trend
FROM last_year o
FULL JOIN this_year n USING (siiir_code)
