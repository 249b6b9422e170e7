-- uses: alerts
WITH ranked AS (
    SELECT broker_time::DATE AS publish_date, epoch_us(broker_time) - epoch_us(event_time) AS latency,
        100 * count(*) OVER (one_day ORDER BY latency) // count(*) OVER one_day AS reached
    FROM alerts
    WHERE event_time IS NOT NULL
    WINDOW one_day AS (PARTITION BY publish_date, latency >= 0)
)
SELECT publish_date, count(*) FILTER (latency >= 0) AS measured, count(*) FILTER (latency < 0) AS clock_ahead,
    count(*) FILTER (latency >= 0 AND latency < 500000) AS within_target,
    min(latency) FILTER (latency >= 0 AND reached >= 50) AS p50_us,
    min(latency) FILTER (latency >= 0 AND reached >= 95) AS p95_us,
    min(latency) FILTER (latency >= 0 AND reached >= 99) AS p99_us
FROM ranked
GROUP BY publish_date
