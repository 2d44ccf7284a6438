SELECT
    candidate_id, siiir_code, final_average,
    rank() OVER (PARTITION BY siiir_code ORDER BY final_average DESC) AS place
FROM ({{first_entry_per_session}})
WHERE exam_session = 'iunie_2025' AND siiir_code IS NOT NULL
    AND final_status = 'Promovat' AND final_average BETWEEN 1 AND 10
QUALIFY place <= 3
