SELECT *, rank() OVER (PARTITION BY exam_session ORDER BY pass_rate DESC) AS school_rank
FROM (
    SELECT exam_session, siiir_code, {{pass_figures}}
    FROM ({{stored_results}})
    JOIN candidates USING (candidate_id)
    JOIN schools USING (school_id)
    WHERE siiir_code IS NOT NULL
    GROUP BY exam_session, siiir_code
)
