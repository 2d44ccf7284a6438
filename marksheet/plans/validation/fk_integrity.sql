SELECT
    count(*) FILTER (column_name = 'school_id') AS candidates_cu_school_invalid,
    count(*) FILTER (column_name = 'specialization_id') AS candidates_cu_specialization_invalid,
    count(*) FILTER (column_name = 'candidate_id') AS results_cu_candidate_invalid,
    count(*) FILTER (column_name = 'subject_ea_id') AS results_cu_subject_ea_invalid
FROM ({{list_orphan_rows}})
