WITH entries AS MATERIALIZED ({{first_entry_per_session}})
SELECT
    CASE WHEN s.row_no IS NULL THEN 'june_only' WHEN j.row_no IS NULL THEN 'second_only' ELSE 'both' END
        AS presence,
    j.final_status AS june_status,
    s.final_status AS second_status,
    count(*) AS candidates,
    count(*) FILTER (j.siiir_code <> s.siiir_code) AS moved_school,
    count(*) FILTER (
        1 <= j.grade_ea AND j.grade_ea < s.grade_ea AND s.grade_ea <= 10
        OR 1 <= j.grade_eb AND j.grade_eb < s.grade_eb AND s.grade_eb <= 10
        OR 1 <= j.grade_ec AND j.grade_ec < s.grade_ec AND s.grade_ec <= 10
        OR 1 <= j.grade_ed AND j.grade_ed < s.grade_ed AND s.grade_ed <= 10
    ) AS improved
FROM (FROM entries WHERE exam_session = 'iunie_2025') j
FULL JOIN (FROM entries WHERE exam_session = 'sesiunea2_2025') s USING (candidate_id)
GROUP BY ALL
