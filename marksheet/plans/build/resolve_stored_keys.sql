WITH subjects AS (FROM exam_subjects)
SELECT
    row_no,
    cod_unic_candidat AS candidate_id,
    (SELECT min(school_id) FROM schools WHERE siiir_code = unitate_siiir) AS school_id,
    (SELECT min(specialization_id) FROM specializations WHERE {{same_specialization}}) AS specialization_id,
    {{subject_ids}}
FROM ({{cleaned_june_sheet}})
