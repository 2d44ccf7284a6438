WITH sessions AS (
    SELECT list_unique(list(exam_session)) AS sat FROM exam_results GROUP BY candidate_id
)
SELECT count(*) FILTER (sat = 2) AS candidati_in_ambele_sesiuni
FROM sessions
