-- uses: stored_verdicts
SELECT
    CASE
        WHEN level IS NULL THEN 'null_level'
        WHEN level_idx IS NULL THEN 'unseen_level'
        WHEN max_length IS NULL THEN 'no_message'
        WHEN avg_bytes IS NULL THEN 'no_bytes'
        ELSE 'scorable'
    END AS outcome,
    level, count(*) AS windows, sum(event_count)::BIGINT AS event_count,
    count(*) FILTER (is_anomaly = 1) AS attack_windows
FROM stored_verdicts
WHERE tumbling AND model_name = 'live'
GROUP BY ALL
