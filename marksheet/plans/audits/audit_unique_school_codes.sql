SELECT siiir_code, count(*) AS row_count, list_sort(list_distinct(list(school_id))) AS school_ids
FROM schools
WHERE siiir_code IS NOT NULL
GROUP BY siiir_code
HAVING count(*) > 1
