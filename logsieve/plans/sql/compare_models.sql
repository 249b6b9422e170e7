-- uses: stored_verdicts
WITH judged AS (
    SELECT window_start, client_ip, level, is_anomaly,
        max(verdict) FILTER (model_name = 'live') AS live_verdict,
        max(verdict) FILTER (model_name = 'candidate') AS candidate_verdict
    FROM (
        SELECT *, CASE flagged WHEN true THEN 'flagged' WHEN false THEN 'quiet' ELSE 'unscorable' END AS verdict
        FROM stored_verdicts
    )
    WHERE tumbling
    GROUP BY ALL
)
SELECT live_verdict, candidate_verdict, count(*) AS windows, count(*) FILTER (is_anomaly = 1) AS attack_windows,
    count(*) FILTER (is_anomaly = 0) AS benign_windows, count(DISTINCT client_ip) AS clients
FROM judged
GROUP BY ALL
