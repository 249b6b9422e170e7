-- uses: stored_windows
SELECT window_start, client_ip, level, window_start + INTERVAL 10 SECOND AS window_end, log_count, avg_bytes, max_length
FROM stored_windows
