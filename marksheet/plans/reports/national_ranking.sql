SELECT
    exam_session, candidate_id, final_average,
    rank() OVER (PARTITION BY exam_session ORDER BY final_average DESC) AS national_rank,
    cume_dist() OVER (PARTITION BY exam_session ORDER BY final_average) AS share_at_or_below
FROM ({{first_entry_per_session}})
WHERE final_average BETWEEN 1 AND 10
