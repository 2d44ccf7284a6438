SELECT exam_session, count(*) AS nr_rezultate
FROM exam_results
GROUP BY ALL
