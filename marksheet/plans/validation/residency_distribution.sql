SELECT residency_area, count(*) AS nr_candidati
FROM schools
JOIN candidates USING (school_id)
GROUP BY ALL
