WITH subjects AS MATERIALIZED ({{build_exam_subjects}})
SELECT
    stack_no AS exam_result_id, cod_unic_candidat AS candidate_id, {{subject_ids}},
    exam_session,
    nota_ea AS grade_ea, nota_eb AS grade_eb, nota_ec AS grade_ec, nota_ed AS grade_ed,
    status_ea, status_eb, status_ec, status_ed,
    contestatie_ea AS contest_ea, nota_contestatie_ea AS contest_grade_ea,
    contestatie_eb AS contest_eb, nota_contestatie_eb AS contest_grade_eb,
    contestatie_ec AS contest_ec, nota_contestatie_ec AS contest_grade_ec,
    contestatie_ed AS contest_ed, nota_contestatie_ed AS contest_grade_ed,
    punctaj_digitale AS digital_score, medie AS final_average, status AS final_status
FROM ({{cleaned_sheets}})
