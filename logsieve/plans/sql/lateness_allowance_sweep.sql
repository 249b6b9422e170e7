-- uses: topic_records
WITH taken AS (
    SELECT client_ip, event_time,
        max(epoch_us(event_time)) OVER (ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - epoch_us(event_time) AS lateness
    FROM topic_records
    WHERE event_time <= broker_time + INTERVAL 1 MINUTE
)
SELECT allowance_seconds, count(event_time) AS event_count,
    count(*) FILTER (lateness > allowance_seconds::BIGINT * 1000000) AS late_events,
    count(DISTINCT client_ip) FILTER (lateness > allowance_seconds::BIGINT * 1000000) AS late_clients,
    late_events / nullif(event_count, 0) AS late_share
FROM (SELECT unnest([0, 5, 10, 30, 60, 120, 300, 900, 1800]) AS allowance_seconds) LEFT JOIN taken ON true
GROUP BY allowance_seconds
