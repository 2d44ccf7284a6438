-- Every stored row: its table, its primary key and all its values as text.
SELECT 'schools' AS table_name, school_id AS id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM schools
UNION ALL SELECT 'specializations', specialization_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM specializations
UNION ALL SELECT 'exam_subjects', subject_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM exam_subjects
UNION ALL SELECT 'candidates', candidate_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM candidates
UNION ALL SELECT 'exam_results', exam_result_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM ({{stored_results}})
