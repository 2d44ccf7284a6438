SELECT 'feed' AS source, arrival_no AS source_row, exam_session, cod_unic_candidat AS candidate_id,
    {{result_values}}
FROM ({{cleaned_feed}})
WHERE cod_unic_candidat IS NOT NULL AND exam_session <> 'sesiunea2_2025'
UNION ALL
SELECT 'sheet', row_no, exam_session, cod_unic_candidat, {{result_values}}
FROM ({{cleaned_sheets}})
WHERE exam_session = 'sesiunea2_2025'
