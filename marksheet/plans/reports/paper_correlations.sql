WITH measures AS MATERIALIZED (
    SELECT
        result_no, exam_session,
        unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['grade_ea', 'grade_eb', 'grade_ec', 'grade_ed', 'digital_score']) AS name,
        unnest(
            list_transform([grade_ea, grade_eb, grade_ec, grade_ed], lambda x: if(x BETWEEN 1 AND 10, x, NULL))
            || [if(digital_score BETWEEN 0 AND 100, digital_score, NULL)]
        ) AS amount
    FROM (SELECT *, row_number() OVER () AS result_no FROM ({{stored_results}}))
)
SELECT
    x.exam_session, x.name AS first_measure, y.name AS second_measure,
    count(x.amount + y.amount) AS pairs,
    CASE WHEN count(DISTINCT x.amount + 0 * y.amount) > 1 AND count(DISTINCT y.amount + 0 * x.amount) > 1
        THEN corr(x.amount, y.amount) END AS correlation
FROM measures x
JOIN measures y ON x.result_no = y.result_no AND x.place < y.place
GROUP BY ALL
