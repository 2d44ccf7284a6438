SELECT 'schools' AS table_name, 'siiir_code' AS column_name,
    count(*) AS row_count, count(*) - count(siiir_code) AS null_rows
FROM schools
UNION ALL SELECT 'exam_subjects', 'exam_code', count(*), count(*) - count(exam_code) FROM exam_subjects
UNION ALL SELECT 'exam_subjects', 'subject_name', count(*), count(*) - count(subject_name) FROM exam_subjects
UNION ALL SELECT 'exam_results', 'candidate_id', count(*), count(*) - count(candidate_id) FROM exam_results
