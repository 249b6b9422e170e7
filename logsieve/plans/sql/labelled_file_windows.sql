-- uses: file_lines, sidecar_labels
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, client_ip, level, count(message) AS log_count,
    avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length, max(is_anomaly) AS is_anomaly
FROM file_lines JOIN sidecar_labels USING (file_id, line_no)
WHERE event_time IS NOT NULL
GROUP BY ALL
