SELECT
    round(avg(grade_ea), 2) AS media_la_romana,
    round(avg(grade_ec), 2) AS media_la_proba_obligatorie,
    round(avg(grade_ed), 2) AS media_la_alegere,
    round(avg(final_average), 2) AS media_finala,
    min(final_average) AS nota_minima,
    max(final_average) AS nota_maxima
FROM ({{stored_results}})
WHERE final_status = 'Promovat'
