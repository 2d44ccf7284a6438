WITH checks AS (
    SELECT *, 0 AS expected
    FROM ({{fk_integrity}}) UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'note_invalide', ({{leftover_sentinels}}), 0
    UNION ALL SELECT
        'candidati_in_ambele_sesiuni', ({{both_sessions}}), (SELECT count(*) FROM ({{repeated_candidates}}))
)
SELECT *, observed = expected AS ok
FROM checks
