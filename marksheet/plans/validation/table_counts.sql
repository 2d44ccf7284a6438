SELECT tabela, count(table_name) AS total
FROM unnest(['schools', 'specializations', 'exam_subjects', 'candidates', 'exam_results']) AS names (tabela)
LEFT JOIN ({{stored_rows}}) ON table_name = tabela
GROUP BY tabela
