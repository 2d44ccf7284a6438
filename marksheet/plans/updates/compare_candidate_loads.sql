WITH new_side AS (
    SELECT cod_unic_candidat AS candidate_id, unitate_siiir AS new_school,
        [sex, forma_de_invatamant, clasa, promotie, limba_moderna, unitate_siiir] AS new_values
    FROM ({{cleaned_sheets}})
    QUALIFY stack_no = min(stack_no) OVER (PARTITION BY cod_unic_candidat)
),
old_side AS (
    SELECT candidate_id, code, [sex, education_form, class, promotion_year, modern_language, code] AS old_values
    FROM candidates
    LEFT JOIN (SELECT school_id, min(siiir_code) AS code FROM schools GROUP BY ALL) USING (school_id)
    WHERE candidate_id IS NOT NULL
)
SELECT
    candidate_id,
    CASE
        WHEN count(old_values) = 0 THEN 'added'
        WHEN count(new_values) = 0 THEN 'removed'
        WHEN bool_or(old_values IS NOT DISTINCT FROM new_values) THEN 'same'
        ELSE 'changed' END AS outcome,
    min(code) AS old_school,
    min(new_school) AS new_school
FROM old_side
FULL JOIN new_side USING (candidate_id)
GROUP BY candidate_id
