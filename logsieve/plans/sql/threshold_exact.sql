-- uses: ranked_scores
SELECT count(*) AS windows, any_value(p90) AS threshold, count(*) FILTER (score > p90) AS flagged_windows
FROM live_scores, (SELECT min(score) AS p90 FROM ranked_scores WHERE overall >= 90)
