-- uses: stored_verdicts
WITH ranked AS (
    SELECT model_name, is_anomaly,
        count(*) FILTER (is_anomaly = 0) OVER (PARTITION BY model_name ORDER BY score)
        - count(*) FILTER (is_anomaly = 0) OVER (PARTITION BY model_name, score) / 2 AS beaten,
        avg(is_anomaly) OVER (PARTITION BY model_name ORDER BY score DESC) AS attack_share
    FROM stored_verdicts
    WHERE tumbling AND score IS NOT NULL AND is_anomaly IS NOT NULL
)
SELECT model_name, count(*) FILTER (is_anomaly = 1) AS attacks, count(*) FILTER (is_anomaly = 0) AS benign,
    sum(beaten) FILTER (is_anomaly = 1) / nullif(attacks * benign, 0) AS roc_auc,
    avg(attack_share) FILTER (is_anomaly = 1) AS average_precision
FROM models LEFT JOIN ranked USING (model_name)
GROUP BY model_name
