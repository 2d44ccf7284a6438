SELECT
    exam_session, cod_unic_candidat AS candidate_id, row_no, {{result_values}},
    count(*) OVER entry - 1 AS dropped_rows
FROM ({{cleaned_sheets}})
WINDOW entry AS (PARTITION BY exam_session, cod_unic_candidat)
QUALIFY row_no = min(row_no) OVER entry
