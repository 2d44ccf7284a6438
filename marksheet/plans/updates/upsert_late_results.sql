WITH base AS (SELECT * EXCLUDE (row_no, dropped_rows) FROM ({{first_entry_per_session}})),
latest AS (SELECT * EXCLUDE (arrival_no, changed_at) FROM ({{stream_upsert_results}}))
SELECT *, 'kept' AS action FROM base ANTI JOIN latest USING (exam_session, candidate_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN base USING (exam_session, candidate_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN base USING (exam_session, candidate_id)
