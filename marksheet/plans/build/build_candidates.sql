SELECT
    cod_unic_candidat AS candidate_id, sex, forma_de_invatamant AS education_form, clasa AS class,
    promotie AS promotion_year, limba_moderna AS modern_language, school_id, specialization_id
FROM (
    FROM ({{cleaned_sheets}})
    QUALIFY stack_no = min(stack_no) OVER (PARTITION BY cod_unic_candidat)
)
JOIN ({{build_schools}}) ON siiir_code IS NOT DISTINCT FROM unitate_siiir
JOIN ({{build_specializations}}) ON {{same_specialization}}
