-- uses: topic_verdicts
SELECT window_start, client_ip, level, log_count, avg_bytes, max_length, cluster, score, flagged, record_key,
    source_payload
FROM topic_verdicts
WHERE delivery_start IS NULL AND model_name = 'live' AND score IS NOT NULL
