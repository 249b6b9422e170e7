-- uses: topic_windows
SELECT window_start, client_ip, level, delivery_start, event_count, log_count, avg_bytes, max_length
FROM topic_windows
WHERE delivery_start IS NOT NULL
