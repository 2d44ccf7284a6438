SELECT status_ea, count(*) AS nr
FROM exam_results
GROUP BY ALL
