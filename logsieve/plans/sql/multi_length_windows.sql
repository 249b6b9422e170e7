-- uses: stored_events
SELECT length_seconds, time_bucket(to_seconds(length_seconds), event_time) AS window_start, client_ip, level,
    count(message) AS log_count, avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length
FROM stored_events, (VALUES (10), (60), (600), (3600)) AS lengths(length_seconds)
WHERE event_time IS NOT NULL
GROUP BY ALL
