-- uses: alerts
WITH days AS (
    SELECT event_time::DATE AS alert_date, client_ip, count(*) AS records,
        count(DISTINCT event_time) AS distinct_times, max(score) AS peak_score
    FROM alerts
    WHERE event_time IS NOT NULL AND client_ip IS NOT NULL
    GROUP BY ALL
)
SELECT alert_date,
    row_number() OVER (
        PARTITION BY alert_date ORDER BY records DESC, peak_score DESC NULLS LAST, client_ip
    )::INTEGER AS place,
    client_ip, records AS alerts, distinct_times, peak_score
FROM days
QUALIFY place <= 10
