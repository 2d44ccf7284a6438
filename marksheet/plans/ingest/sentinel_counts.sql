SELECT
    column_name,
    count(*) FILTER (grade = -1) AS minus_one,
    count(*) FILTER (grade = -2) AS minus_two,
    count(*) FILTER (grade IN (-1, -2)) AS sentinels
FROM unnest(['nota_ea', 'nota_eb', 'nota_ec', 'nota_ed']) AS names (column_name)
LEFT JOIN (
    FROM ({{stack_session_sheets}})
    UNPIVOT (grade FOR column_name IN (nota_ea, nota_eb, nota_ec, nota_ed))
) USING (column_name)
GROUP BY column_name
