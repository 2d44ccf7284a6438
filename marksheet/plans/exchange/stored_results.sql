-- The stored results, with null in place of NaN.
-- NaN is recognised by its text, because DuckDB's isnan() can miss it in Parquet files.
SELECT * REPLACE (
    if(grade_ea::VARCHAR LIKE '%nan', NULL, grade_ea) AS grade_ea,
    if(grade_eb::VARCHAR LIKE '%nan', NULL, grade_eb) AS grade_eb,
    if(grade_ec::VARCHAR LIKE '%nan', NULL, grade_ec) AS grade_ec,
    if(grade_ed::VARCHAR LIKE '%nan', NULL, grade_ed) AS grade_ed,
    if(contest_grade_ea::VARCHAR LIKE '%nan', NULL, contest_grade_ea) AS contest_grade_ea,
    if(contest_grade_eb::VARCHAR LIKE '%nan', NULL, contest_grade_eb) AS contest_grade_eb,
    if(contest_grade_ec::VARCHAR LIKE '%nan', NULL, contest_grade_ec) AS contest_grade_ec,
    if(contest_grade_ed::VARCHAR LIKE '%nan', NULL, contest_grade_ed) AS contest_grade_ed,
    if(final_average::VARCHAR LIKE '%nan', NULL, final_average) AS final_average
)
FROM exam_results
