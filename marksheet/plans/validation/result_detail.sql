SELECT * EXCLUDE (exam_result_id)
FROM (
    SELECT
        exam_result_id, candidate_id, sex, specialization_name, profile, track, siiir_code,
        residency_area, exam_session, subject_name AS materie_ea, grade_ea, final_average, final_status
    FROM ({{stored_results}})
    JOIN candidates USING (candidate_id)
    JOIN specializations USING (specialization_id)
    JOIN schools USING (school_id)
    LEFT JOIN exam_subjects ON subject_id = subject_ea_id
    ORDER BY ALL NULLS LAST
    LIMIT 10
)
