WITH edits AS (
    SELECT exam_session, cod_unic_candidat AS candidate_id, changed_at AS valid_from, arrival_no,
        {{result_values}}
    FROM ({{cleaned_feed}})
    WHERE cod_unic_candidat IS NOT NULL AND exam_session IS NOT NULL AND changed_at IS NOT NULL
),
starts AS (
    FROM edits
    QUALIFY (siiir_code, grade_ea, grade_eb, grade_ec, grade_ed, final_average, final_status)
        IS DISTINCT FROM
        lag((siiir_code, grade_ea, grade_eb, grade_ec, grade_ed, final_average, final_status))
        OVER (PARTITION BY exam_session, candidate_id ORDER BY valid_from, arrival_no)
)
SELECT * EXCLUDE (arrival_no), row_number() OVER history AS version_no, lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY exam_session, candidate_id ORDER BY valid_from, arrival_no)
