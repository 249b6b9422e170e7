-- uses: ranked_scores
WITH cuts AS (
    SELECT percentile::INTEGER AS percentile, min(score) AS cut
    FROM range(50, 100) AS percentiles(percentile) JOIN ranked_scores ON overall >= percentile
    GROUP BY ALL
)
SELECT percentile, cut AS threshold, count(*) FILTER (score > cut) AS flagged_windows,
    count(*) FILTER (score > cut AND is_anomaly = 1) AS tp, count(*) FILTER (score > cut AND is_anomaly = 0) AS fp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS attack_precision,
    coalesce(tp / nullif(count(*) FILTER (is_anomaly = 1), 0), 0) AS attack_recall
FROM cuts, live_scores
GROUP BY percentile, cut
