SELECT
    candidate_id,
    count(*) AS result_rows,
    count(DISTINCT exam_session) AS sessions,
    sessions = 2 AS in_exactly_two,
    result_rows > sessions AS double_entry
FROM exam_results
WHERE candidate_id IS NOT NULL AND exam_session IS NOT NULL
GROUP BY candidate_id
HAVING result_rows > 1
