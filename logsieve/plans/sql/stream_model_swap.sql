-- uses: topic_verdicts
WITH in_force AS (
    SELECT delivery_start,
        CASE WHEN row_number() OVER (ORDER BY delivery_start) <= 2 THEN 'live' ELSE 'candidate' END AS model_name
    FROM (SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, broker_time) AS delivery_start FROM log_topic)
)
SELECT window_start, client_ip, level, model_name, log_count, score, flagged
FROM topic_verdicts JOIN in_force USING (delivery_start, model_name)
WHERE score IS NOT NULL
QUALIFY delivery_start = max(delivery_start) OVER (PARTITION BY window_start, client_ip, level)
