SELECT exam_session, cod_unic_candidat AS candidate_id, arrival_no, changed_at, {{result_values}}
FROM ({{cleaned_feed}})
WHERE cod_unic_candidat IS NOT NULL AND exam_session IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY exam_session, cod_unic_candidat ORDER BY changed_at DESC NULLS LAST, arrival_no DESC
)
