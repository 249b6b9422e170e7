-- uses: stored_windows
SELECT level, (row_number() OVER (ORDER BY count(*) DESC, level) - 1)::INTEGER AS level_idx, count(*) AS windows
FROM stored_windows
WHERE tumbling AND level IS NOT NULL
GROUP BY level
