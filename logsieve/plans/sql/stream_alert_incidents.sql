-- uses: alerts
WITH marked AS (
    SELECT coalesce(client_ip, 'UNKNOWN') AS client, event_time, score,
        event_time > lag(event_time) OVER (PARTITION BY client ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM alerts
    WHERE event_time IS NOT NULL
)
SELECT client AS client_ip, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS alerts,
    max(score) AS peak_score
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client ORDER BY event_time) AS incident FROM marked)
GROUP BY client, incident
