SELECT
    *,
    CASE
        WHEN candidate_id IS NULL THEN 'no_candidate'
        WHEN exam_session IS NULL THEN 'no_session'
        WHEN siiir_code IS NULL THEN 'no_school'
        WHEN school_id IS NULL THEN 'new_school'
        ELSE 'ok' END AS route
FROM (
    SELECT
        arrival_no, exam_session, cod_unic_candidat AS candidate_id, {{result_values}},
        (SELECT min(school_id) FROM schools s WHERE s.siiir_code = unitate_siiir) AS school_id
    FROM ({{cleaned_feed}})
)
