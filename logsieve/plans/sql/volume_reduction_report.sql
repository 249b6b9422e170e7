-- uses: topic_verdicts
WITH forwarded AS (
    SELECT forward_mode, count(score) AS alerts_out, coalesce(sum(strlen(source_payload)), 0)::BIGINT AS bytes_out
    FROM (VALUES ('all'), ('anomalies')) AS modes(forward_mode)
    LEFT JOIN topic_verdicts
        ON delivery_start IS NULL AND model_name = 'live' AND score IS NOT NULL AND (flagged OR forward_mode = 'all')
    GROUP BY forward_mode
)
SELECT forward_mode, records_in, bytes_in, alerts_out, bytes_out,
    1 - alerts_out / nullif(records_in, 0) AS record_reduction, 1 - bytes_out / nullif(bytes_in, 0) AS byte_reduction
FROM forwarded, (SELECT count(*) AS records_in, coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes_in FROM log_topic)
