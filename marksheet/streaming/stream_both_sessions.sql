SELECT
    cod_unic_candidat AS candidate_id,
    min(received_at) FILTER (exam_session = 'iunie_2025') AS first_june_at,
    min(received_at) FILTER (exam_session = 'sesiunea2_2025') AS first_second_at,
    count(*) FILTER (exam_session = 'iunie_2025') AS june_rows,
    count(*) FILTER (exam_session = 'sesiunea2_2025') AS second_rows
FROM ({{cleaned_feed}})
WHERE cod_unic_candidat IS NOT NULL
GROUP BY ALL
HAVING june_rows > 0 AND second_rows > 0
