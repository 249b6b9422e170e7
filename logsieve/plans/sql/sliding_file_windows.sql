-- uses: file_lines
SELECT time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(back) AS window_start, client_ip, level,
    count(message) AS log_count, avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length,
    max(payload) AS source_payload, strftime(arg_max(event_time, payload), 'alerts-%Y.%m.%d') AS bucket_name
FROM file_lines, (VALUES (0), (5)) AS steps(back)
WHERE event_time IS NOT NULL
GROUP BY ALL
