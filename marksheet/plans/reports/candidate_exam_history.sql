WITH attempts AS (
    SELECT
        *,
        list_position(
            ['iunie_2024', 'sesiunea2_2024', 'speciala_2024', 'iunie_2025', 'sesiunea2_2025'], exam_session
        ) AS place
    FROM (
        SELECT candidate_id, exam_session, final_average, final_status FROM ({{stored_results}})
        UNION ALL
        SELECT cod_unic_candidat, exam_session, medie, status FROM ({{cleaned_sheets}})
    )
    WHERE candidate_id IS NOT NULL AND exam_session IS NOT NULL
)
SELECT
    candidate_id,
    count(DISTINCT exam_session) AS sessions,
    first(exam_session ORDER BY place NULLS LAST, exam_session) AS first_session,
    last(exam_session ORDER BY place NULLS LAST, exam_session) AS last_session,
    first(exam_session ORDER BY place NULLS LAST, exam_session) FILTER (final_status = 'Promovat') AS passed_in,
    max(final_average) FILTER (final_average BETWEEN 1 AND 10) AS best_average
FROM attempts
GROUP BY candidate_id
