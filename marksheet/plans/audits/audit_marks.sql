WITH papers AS ({{unpivot_papers}}),
averages AS (
    SELECT
        exam_result_id,
        final_average,
        list_transform(
            [[contest_grade_ea, grade_ea], [contest_grade_eb, grade_eb],
             [contest_grade_ec, grade_ec], [contest_grade_ed, grade_ed]],
            lambda pair: list_filter(pair, lambda mark: mark BETWEEN 1 AND 10)[1]
        ) AS standing
    FROM ({{stored_results}})
),
marks AS (
    SELECT exam_result_id, 'grade_' || exam_code AS column_name, grade AS mark FROM papers
    UNION ALL SELECT exam_result_id, 'contest_grade_' || exam_code, contest_grade FROM papers
    UNION ALL SELECT exam_result_id, 'final_average', final_average FROM averages
)
SELECT exam_result_id, 'out_of_range' AS finding, column_name, mark
FROM marks
WHERE mark NOT BETWEEN 1 AND 10 AND mark NOT IN (-1, -2)
UNION ALL
SELECT exam_result_id, 'appeal_mismatch', 'contest_grade_' || exam_code, contest_grade
FROM papers
WHERE contest_grade BETWEEN 1 AND 10 AND contest IS DISTINCT FROM 'Da'
    OR contest_grade IS NULL AND contest = 'Da'
UNION ALL
SELECT exam_result_id, 'average_mismatch', 'final_average', final_average
FROM averages
WHERE final_average BETWEEN 1 AND 10
    AND standing[1] + standing[3] + standing[4] IS NOT NULL
    AND abs(final_average - list_avg(standing)) > 0.011
