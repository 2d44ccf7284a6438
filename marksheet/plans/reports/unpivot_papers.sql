SELECT
    exam_result_id, candidate_id, exam_session, exam_code, subject_id, grade, status, contest, contest_grade,
    CASE WHEN contest_grade BETWEEN 1 AND 10 THEN contest_grade WHEN grade BETWEEN 1 AND 10 THEN grade END
        AS standing_grade
FROM ({{stored_results}})
UNPIVOT INCLUDE NULLS ((subject_id, grade, status, contest, contest_grade) FOR exam_code IN (
    (subject_ea_id, grade_ea, status_ea, contest_ea, contest_grade_ea) AS ea,
    (subject_eb_id, grade_eb, status_eb, contest_eb, contest_grade_eb) AS eb,
    (subject_ec_id, grade_ec, status_ec, contest_ec, contest_grade_ec) AS ec,
    (subject_ed_id, grade_ed, status_ed, contest_ed, contest_grade_ed) AS ed
))
WHERE coalesce(subject_id, grade, contest_grade) IS NOT NULL OR coalesce(status, contest) IS NOT NULL
