SELECT
    exam_session, final_status, count(*) AS nr_candidati,
    avg(final_average) FILTER (final_average BETWEEN 1 AND 10) AS mean_average
FROM ({{stream_upsert_results}})
GROUP BY ALL
