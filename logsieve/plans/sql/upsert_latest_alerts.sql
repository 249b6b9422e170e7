-- uses: alerts
SELECT event_time, client_ip, level, shard_id, offset_no, message, score, max(score) OVER one_alert AS peak_score,
    count(*) OVER one_alert AS versions, min(broker_time) OVER one_alert AS first_published
FROM alerts
WHERE event_time IS NOT NULL
WINDOW one_alert AS (PARTITION BY event_time, client_ip, level)
QUALIFY row_number() OVER (one_alert ORDER BY broker_time DESC, shard_id DESC, offset_no DESC) = 1
