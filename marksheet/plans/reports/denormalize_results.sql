WITH subjects AS (SELECT DISTINCT ON (subject_id) * FROM exam_subjects ORDER BY ALL NULLS LAST)
SELECT
    exam_result_id, candidate_id, exam_session, sex, education_form, promotion_year,
    siiir_code, residency_area, specialization_name, profile, track,
    (SELECT subject_name FROM subjects WHERE subject_id = subject_ea_id) AS subject_ea,
    (SELECT subject_name FROM subjects WHERE subject_id = subject_eb_id) AS subject_eb,
    (SELECT subject_name FROM subjects WHERE subject_id = subject_ec_id) AS subject_ec,
    (SELECT subject_name FROM subjects WHERE subject_id = subject_ed_id) AS subject_ed,
    grade_ea, grade_eb, grade_ec, grade_ed, final_average, final_status
FROM ({{stored_results}})
LEFT JOIN (SELECT DISTINCT ON (candidate_id) * FROM candidates ORDER BY ALL NULLS LAST) USING (candidate_id)
LEFT JOIN (SELECT DISTINCT ON (school_id) * FROM schools ORDER BY ALL NULLS LAST) USING (school_id)
LEFT JOIN (SELECT DISTINCT ON (specialization_id) * FROM specializations ORDER BY ALL NULLS LAST)
    USING (specialization_id)
