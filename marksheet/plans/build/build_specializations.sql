SELECT
    row_number() OVER (ORDER BY min(stack_no)) AS specialization_id,
    specializare AS specialization_name, profil AS profile, fileira AS track
FROM ({{cleaned_sheets}})
GROUP BY specializare, profil, fileira
