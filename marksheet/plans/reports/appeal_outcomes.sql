WITH papers AS (
    SELECT *, marker = 'Da' AND second_grade BETWEEN 1 AND 10 AS decided
    FROM ({{cleaned_sheets}})
    UNPIVOT INCLUDE NULLS ((subject_name, first_grade, marker, second_grade) FOR exam_code IN (
        (subiect_ea, nota_ea, contestatie_ea, nota_contestatie_ea) AS ea,
        (subiect_eb, nota_eb, contestatie_eb, nota_contestatie_eb) AS eb,
        (subiect_ec, nota_ec, contestatie_ec, nota_contestatie_ec) AS ec,
        (subiect_ed, nota_ed, contestatie_ed, nota_contestatie_ed) AS ed
    ))
    WHERE first_grade BETWEEN 1 AND 10
)
SELECT
    exam_session, exam_code, subject_name,
    count(*) AS graded,
    count(*) FILTER (marker = 'Da') AS appealed,
    count(*) FILTER (decided AND second_grade > first_grade) AS raised,
    count(*) FILTER (decided AND second_grade < first_grade) AS lowered,
    count(*) FILTER (decided AND second_grade = first_grade) AS unchanged,
    avg(first_grade) FILTER (decided) AS mean_before,
    avg(second_grade) FILTER (decided) AS mean_after
FROM papers
GROUP BY ALL
