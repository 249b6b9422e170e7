-- uses: alerts
SELECT coalesce(event_time, broker_time)::DATE AS alert_date, client_ip,
    CASE WHEN alert_date <= last_load - 3 THEN 'summary' ELSE 'store' END AS held_in,
    count(*) AS alerts, max(score) AS peak_score, max(broker_time) AS last_published
FROM alerts, (SELECT max(broker_time)::DATE AS last_load FROM alert_topic)
GROUP BY ALL
