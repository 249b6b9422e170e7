-- uses: ranked_scores
SELECT client_ip, count(*) AS windows, count(*) FILTER (flagged) AS flagged_windows,
    count(DISTINCT window_date) FILTER (flagged) AS flagged_days,
    min(window_start) FILTER (flagged) AS first_flagged, max(window_start) FILTER (flagged) AS last_flagged,
    max(score) AS peak_score, first(window_start ORDER BY score DESC, window_start) AS peak_window,
    min(score) FILTER (in_client >= 50) AS median_score
FROM ranked_scores
GROUP BY client_ip
