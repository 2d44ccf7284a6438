SELECT * EXCLUDE (stack_no)
FROM ({{cleaned_sheets}})
