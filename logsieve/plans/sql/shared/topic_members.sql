-- uses: topic_records
-- Each accepted record once for either sliding window, with the cutoff that is in force for its delivery.
WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, broker_time) AS delivery_start,
        event_time > broker_time + INTERVAL 1 MINUTE AS ahead
    FROM topic_records
    WHERE event_time IS NOT NULL
)
SELECT this.*,
    (
        SELECT max(event_time) - INTERVAL 1 MINUTE FROM delivered
        WHERE NOT ahead AND delivery_start < this.delivery_start
    ) AS cutoff,
    time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(back) AS window_start
FROM delivered AS this, (VALUES (0), (5)) AS steps(back)
