SELECT row_no, {{cleaned_columns}}
FROM june_sheet
