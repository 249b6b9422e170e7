-- uses: alerts
SELECT date_trunc('hour', event_time) AS hour_start, threat, count(*) AS alerts, count(DISTINCT client_ip) AS clients,
    avg(coalesce(score, 0)) AS mean_score, max(coalesce(score, 0)) AS peak_score
FROM alerts
WHERE event_time IS NOT NULL
GROUP BY CUBE (hour_start, threat)
HAVING count(*) > 0
