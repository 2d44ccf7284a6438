SELECT
    row_number() OVER (ORDER BY stack_no) AS school_id,
    unitate_siiir AS siiir_code, unitate_sirues AS sirues_code, mediu_candidat AS residency_area
FROM (
    FROM ({{cleaned_sheets}})
    QUALIFY stack_no = min(stack_no) OVER (PARTITION BY unitate_siiir)
)
