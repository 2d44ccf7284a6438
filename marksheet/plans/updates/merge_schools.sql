WITH offers AS (FROM ({{build_schools}}) WHERE siiir_code IS NOT NULL)
SELECT
    s.school_id,
    siiir_code,
    coalesce(s.sirues_code, o.sirues_code) AS sirues_code,
    coalesce(s.residency_area, o.residency_area) AS residency_area,
    CASE WHEN s.sirues_code IS NULL AND o.sirues_code IS NOT NULL
        OR s.residency_area IS NULL AND o.residency_area IS NOT NULL THEN 'filled' ELSE 'kept' END AS action
FROM schools s
LEFT JOIN offers o USING (siiir_code)
UNION ALL
SELECT
    (SELECT coalesce(max(school_id), 0) FROM schools) + row_number() OVER (ORDER BY offers.school_id),
    siiir_code, sirues_code, residency_area, 'added'
FROM offers
ANTI JOIN schools USING (siiir_code)
