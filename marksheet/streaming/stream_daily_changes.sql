SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    exam_session,
    count(*) AS row_count,
    count(*) FILTER ('Da' IN (contestatie_ea, contestatie_eb, contestatie_ec, contestatie_ed)) AS appeal_rows,
    count(*) FILTER (delay > 86400) AS delayed_rows,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM ({{cleaned_feed}})
    WHERE changed_at IS NOT NULL
)
GROUP BY ALL
