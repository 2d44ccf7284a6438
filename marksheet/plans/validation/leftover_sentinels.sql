SELECT count(*) FILTER (list_has_any([*COLUMNS('^grade_')], [-1, -2])) AS note_invalide
FROM exam_results
