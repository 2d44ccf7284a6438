SELECT depth, exam_session, track, profile, specialization_name, {{pass_figures}}
FROM (
    SELECT
        depth, exam_session, final_status, final_average,
        CASE WHEN depth >= 2 THEN track END AS track,
        CASE WHEN depth >= 3 THEN profile END AS profile,
        CASE WHEN depth >= 4 THEN specialization_name END AS specialization_name
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM ({{stored_results}}))
    JOIN candidates USING (candidate_id)
    JOIN specializations USING (specialization_id)
)
GROUP BY depth, exam_session, track, profile, specialization_name
