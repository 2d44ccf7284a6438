-- Both sheets, cleaned. stack_no is the input order.
SELECT stack_no, exam_session, row_no, {{cleaned_columns}}
FROM ({{stack_session_sheets}})
