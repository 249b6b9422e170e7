-- uses: live_scores
WITH counts AS (
    SELECT count(*) FILTER (flagged AND is_anomaly = 1) AS tp, count(*) FILTER (flagged AND is_anomaly = 0) AS fp,
        count(*) FILTER (NOT flagged AND is_anomaly = 1) AS fn, count(*) FILTER (NOT flagged AND is_anomaly = 0) AS tn,
        nullif(count(is_anomaly), 0) AS labelled,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS attack_f1,
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS benign_f1
    FROM live_scores
)
SELECT tp, fp, fn, tn, coalesce((tp + tn) / labelled, 0) AS accuracy,
    coalesce((attack_f1 * (tp + fn) + benign_f1 * (tn + fp)) / labelled, 0) AS weighted_f1,
    coalesce(tp / nullif(tp + fp, 0), 0) AS attack_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS attack_recall,
    attack_f1
FROM counts
