SELECT
    exam_session, exam_code, subject_name,
    count(*) AS grades, avg(grade) AS mean_grade, min(grade) AS min_grade,
    median(grade) AS median_grade, max(grade) AS max_grade, count(*) FILTER (grade < 5) AS below_five
FROM ({{unpivot_papers}})
LEFT JOIN (SELECT subject_id, min(subject_name) AS subject_name FROM exam_subjects GROUP BY ALL)
    USING (subject_id)
WHERE grade BETWEEN 1 AND 10
GROUP BY ALL
