SELECT
    exam_session, column_name, band_start,
    count(*) FILTER (mark >= band_start AND (mark < band_start + 0.5 OR band_start = 9.5)) AS marks,
    count(*) FILTER (mark < band_start + 0.5 OR band_start = 9.5) / count(*) AS cumulative_share
FROM (SELECT *, unnest(range(2, 20)) / 2 AS band_start FROM ({{sheet_marks}}))
GROUP BY exam_session, column_name, band_start
