SELECT
    cod_unic_candidat AS candidate_id, arrival_no, received_at, sex, forma_de_invatamant AS education_form,
    clasa AS class, promotie AS promotion_year, limba_moderna AS modern_language, unitate_siiir AS siiir_code
FROM ({{cleaned_feed}})
WHERE cod_unic_candidat IS NOT NULL
    AND NOT EXISTS (FROM candidates c WHERE c.candidate_id = cod_unic_candidat)
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY cod_unic_candidat)
