-- uses: topic_members
SELECT window_start, client_ip, level, count(*) AS event_count, count(message) AS log_count,
    avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length,
    min(delivery_start) AS first_delivery, max(delivery_start) AS last_delivery
FROM topic_members
WHERE window_start = time_bucket(INTERVAL 10 SECOND, event_time)
GROUP BY ALL
