-- uses: stored_verdicts
WITH noticed AS (
    SELECT seq, e.client_ip, event_time, min(w.window_start + INTERVAL 10 SECOND) FILTER (flagged) AS noticed_at
    FROM stored_members AS e
    JOIN stored_verdicts AS w
        ON e.window_start = w.window_start AND e.client_ip = w.client_ip AND e.level IS NOT DISTINCT FROM w.level
    WHERE model_name = 'live' AND e.is_anomaly = 1
    GROUP BY ALL
),
marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY client_ip ORDER BY event_time) + INTERVAL 1 MINUTE AS opens
    FROM noticed
)
SELECT client_ip, min(event_time) AS attack_start, max(event_time) AS attack_end, count(*) AS event_count,
    min(noticed_at) AS detected_at, epoch_us(detected_at) - epoch_us(attack_start) AS delay_us
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY event_time) AS attack FROM marked)
GROUP BY client_ip, attack
