SELECT
    row_number() OVER (ORDER BY paper, min(stack_no)) AS subject_id,
    paper[-2:] AS exam_code,
    subject_name
FROM ({{cleaned_sheets}})
UNPIVOT (subject_name FOR paper IN (subiect_ea, subiect_eb, subiect_ec, subiect_ed))
GROUP BY paper, subject_name
