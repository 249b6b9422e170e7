-- uses: live_scores
SELECT window_start, client_ip, level, cluster, score,
    list_transform(vector, lambda x, i: (x - centre[i]) ** 2 / score ** 2) AS shares,
    ['level_idx', 'log_count', 'avg_bytes', 'max_length'][list_position(shares, list_max(shares))] AS main_feature,
    list_transform(vector, lambda x, i: x > centre[i])[list_position(shares, list_max(shares))] AS above_centre
FROM live_scores
WHERE flagged
