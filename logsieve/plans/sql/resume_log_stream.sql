-- uses: topic_verdicts
SELECT window_start, client_ip, level, log_count, avg_bytes, max_length, score, flagged, record_key,
    count(*) OVER one_window AS versions
FROM topic_verdicts
WHERE delivery_start IS NOT NULL AND model_name = 'live' AND score IS NOT NULL
WINDOW one_window AS (PARTITION BY window_start, client_ip, level)
QUALIFY delivery_start = max(delivery_start) OVER one_window
