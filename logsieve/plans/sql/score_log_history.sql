-- uses: stored_verdicts
SELECT window_start, client_ip, level, log_count, avg_bytes, max_length, cluster, score, flagged
FROM stored_verdicts
WHERE tumbling AND model_name = 'live' AND level_idx IS NOT NULL
