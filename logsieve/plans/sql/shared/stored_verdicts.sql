-- uses: stored_windows, models
-- Every window under either model. The cluster, score and flag are null if the model cannot score it.
SELECT stored_windows.*, model_name, threshold,
    list_position(levels, level) - 1 AS level_idx,
    CASE WHEN level_idx + avg_bytes + max_length IS NOT NULL THEN list_transform(
        [level_idx::DOUBLE, log_count, avg_bytes, max_length],
        lambda x, i: CASE WHEN deviations[i] = 0 THEN 0 ELSE x / deviations[i] END
    ) END AS vector,
    list_transform(centres, lambda c: list_distance(c, vector)) AS distances,
    list_min(distances) AS score,
    CASE WHEN score IS NOT NULL THEN list_position(distances, score) - 1 END AS cluster,
    centres[cluster + 1] AS centre,
    score > threshold AS flagged
FROM stored_windows, models
