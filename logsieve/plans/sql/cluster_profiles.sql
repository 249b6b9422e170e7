-- uses: ranked_scores
SELECT cluster, count(score) AS windows, count(*) FILTER (flagged) AS flagged_windows,
    count(*) FILTER (is_anomaly = 1) AS attack_windows,
    count(*) FILTER (is_anomaly = 1 AND NOT flagged) AS hidden_attacks,
    avg(log_count) AS mean_log_count, avg(avg_bytes) AS mean_avg_bytes, avg(max_length) AS mean_max_length,
    coalesce(sum(score ** 2), 0) AS squared_error, min(score) FILTER (in_cluster >= 90) AS p90_score
FROM (SELECT unnest(range(len(centres)))::INTEGER AS cluster FROM models WHERE model_name = 'live')
LEFT JOIN ranked_scores USING (cluster)
GROUP BY cluster
