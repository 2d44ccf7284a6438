-- Every valid grade and average in the sheets.
SELECT exam_session, fileira AS track, column_name, mark
FROM ({{cleaned_sheets}})
UNPIVOT (mark FOR column_name IN (nota_ea, nota_eb, nota_ec, nota_ed, medie))
WHERE mark BETWEEN 1 AND 10
