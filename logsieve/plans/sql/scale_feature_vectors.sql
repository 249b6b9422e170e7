-- uses: numbered_levels
WITH elements AS (
    SELECT window_start, client_ip, level, unnest([level_idx::DOUBLE, log_count, avg_bytes, max_length]) AS x,
        unnest([0, 1, 2, 3]) AS i
    FROM stored_windows JOIN numbered_levels USING (level)
    WHERE tumbling AND avg_bytes IS NOT NULL AND max_length IS NOT NULL
),
spread AS (
    SELECT i, min(x) = max(x) AS is_constant, avg(x) AS mean, stddev_samp(x) AS of_sample, stddev_pop(x) AS of_all
    FROM elements
    GROUP BY i
)
SELECT window_start, client_ip, level, list(x ORDER BY i) AS raw_vector,
    list(CASE WHEN is_constant THEN 0 ELSE x / of_sample END ORDER BY i) AS vector,
    list(CASE WHEN is_constant THEN 0 ELSE (x - mean) / of_all END ORDER BY i) AS z_scores
FROM elements JOIN spread USING (i)
GROUP BY ALL
