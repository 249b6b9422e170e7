-- uses: stored_verdicts, alerts
WITH published AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, client_ip, level, count(*) AS alerts
    FROM alerts
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(w.window_start, p.window_start)::DATE AS window_date,
    CASE
        WHEN w.window_start IS NULL THEN 'no_logs' WHEN flagged THEN 'flagged' WHEN NOT flagged THEN 'quiet'
        ELSE 'unscorable'
    END AS verdict,
    count(*) AS windows, count(alerts) AS alerted_windows, coalesce(sum(alerts), 0)::BIGINT AS alerts
FROM (FROM stored_verdicts WHERE tumbling AND model_name = 'live') AS w
FULL JOIN published AS p
    ON p.window_start = w.window_start AND p.client_ip IS NOT DISTINCT FROM w.client_ip
    AND p.level IS NOT DISTINCT FROM w.level
GROUP BY ALL
