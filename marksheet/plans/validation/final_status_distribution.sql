SELECT final_status, count(*) AS nr_candidati
FROM exam_results
GROUP BY ALL
