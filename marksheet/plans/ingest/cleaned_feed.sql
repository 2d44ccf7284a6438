SELECT
    arrival_no, received_at, changed_at,
    nullif(trim(exam_session, {{white_space}}), '') AS exam_session,
    {{cleaned_columns}}
FROM late_rows
