-- uses: stored_windows, models
WITH measured AS (
    SELECT window_start, client_ip, level, threshold,
        list_position(levels, level) IS NOT NULL AS known_level,
        coalesce(list_position(levels, level) - 1, len(levels))::INTEGER AS level_idx,
        list_transform(
            [level_idx::DOUBLE, log_count, avg_bytes, max_length],
            lambda x, i: CASE WHEN deviations[i] = 0 THEN 0 ELSE x / deviations[i] END
        ) AS vector,
        list_transform(centres, lambda c: list_distance(c, vector)) AS distances
    FROM stored_windows, models
    WHERE tumbling AND model_name = 'live' AND avg_bytes IS NOT NULL AND max_length IS NOT NULL
)
SELECT window_start, client_ip, level, known_level, level_idx,
    list_position(distances, list_min(distances)) - 1 AS cluster, list_min(distances) AS score,
    score > threshold AS flagged
FROM measured
