-- uses: stored_events
SELECT seq, ts_text, level, thread, logger, message, client_ip, bytes_sent, is_anomaly
FROM stored_events
WHERE is_anomaly IS NOT NULL
