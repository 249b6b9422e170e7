-- uses: ranked_scores
WITH cuts AS (
    SELECT window_date + 1 AS next_date, min(score) AS cut FROM ranked_scores WHERE in_day >= 90 GROUP BY ALL
)
SELECT window_date, count(*) AS windows, any_value(coalesce(cut, s.threshold)) AS threshold,
    count(cut) > 0 AS recalibrated, count(*) FILTER (score > coalesce(cut, s.threshold)) AS flagged_rolling,
    count(*) FILTER (flagged) AS flagged_saved
FROM live_scores AS s LEFT JOIN cuts ON window_date = next_date
GROUP BY window_date
