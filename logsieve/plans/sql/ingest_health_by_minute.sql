-- uses: topic_records
WITH ranked AS (
    SELECT *, date_trunc('minute', broker_time) AS minute_start, epoch_us(broker_time) - epoch_us(event_time) AS delay,
        count(*) OVER (PARTITION BY date_trunc('second', broker_time)) AS in_second,
        100 * count(delay) OVER (one_minute ORDER BY delay) // nullif(count(delay) OVER one_minute, 0) AS reached
    FROM topic_records
    WINDOW one_minute AS (PARTITION BY minute_start)
)
SELECT minute_start, count(*) AS records, count(*) FILTER (NOT is_object) AS malformed,
    count(*) FILTER (is_object AND event_time IS NULL) AS timeless, count(event_time) AS accepted,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(in_second) AS peak_per_second,
    min(delay) FILTER (reached >= 50) AS median_lag_us, min(delay) FILTER (reached >= 99) AS p99_lag_us
FROM ranked
GROUP BY minute_start
