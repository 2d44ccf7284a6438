SELECT
    exam_session, residency_area, trait, trait_value, {{pass_figures}},
    avg(digital_score) FILTER (digital_score BETWEEN 0 AND 100) AS mean_digital
FROM ({{stored_results}})
JOIN (
    SELECT
        candidate_id, school_id,
        unnest(['sex', 'education_form', 'promotion_year', 'modern_language', 'all']) AS trait,
        unnest([sex, education_form, promotion_year, modern_language, NULL]) AS trait_value
    FROM candidates
) USING (candidate_id)
JOIN schools USING (school_id)
GROUP BY exam_session, residency_area, trait, trait_value
