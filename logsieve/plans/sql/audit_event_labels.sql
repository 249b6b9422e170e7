WITH labels AS (
    SELECT seq, count(*) AS label_rows, count(DISTINCT is_anomaly) FILTER (is_anomaly IN (0, 1)) AS verdicts
    FROM app_log_labels
    GROUP BY seq
)
SELECT
    CASE
        WHEN app_logs.seq IS NULL THEN 'orphaned'
        WHEN labels.seq IS NULL THEN 'unlabelled'
        WHEN verdicts = 0 THEN 'unreadable'
        WHEN verdicts = 2 THEN 'conflicting'
        WHEN labels.label_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    count(*) AS line_count, coalesce(sum(labels.label_rows), 0)::BIGINT AS label_rows
FROM app_logs FULL JOIN labels ON labels.seq = app_logs.seq
GROUP BY status
