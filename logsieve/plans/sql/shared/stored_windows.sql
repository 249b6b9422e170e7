-- uses: stored_members
SELECT window_start, client_ip, level, tumbling, count(*) AS event_count, count(message) AS log_count,
    avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length, max(is_anomaly) AS is_anomaly
FROM stored_members
GROUP BY ALL
