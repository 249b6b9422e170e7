-- uses: live_scores
SELECT window_date, cluster,
    row_number() OVER (
        PARTITION BY window_date, cluster ORDER BY score DESC, window_start, client_ip NULLS FIRST, level
    )::INTEGER AS place,
    window_start, client_ip, level, score
FROM live_scores
WHERE NOT flagged
QUALIFY place <= 20
