-- uses: topic_verdicts
SELECT window_start, client_ip, level, log_count, avg_bytes, max_length, score, flagged
FROM topic_verdicts
WHERE delivery_start IS NOT NULL AND model_name = 'live' AND score IS NOT NULL
    AND window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM topic_members WHERE NOT ahead)
QUALIFY delivery_start = max(delivery_start) OVER (PARTITION BY window_start, client_ip, level)
