SELECT topic, shard_id, offset_no + 1 AS first_missing, lead(offset_no) OVER one_shard - 1 AS last_missing,
    last_missing - offset_no AS missing, broker_time AS time_before, lead(broker_time) OVER one_shard AS time_after
FROM (
    SELECT 'log_topic' AS topic, shard_id, offset_no, broker_time FROM log_topic
    UNION ALL
    SELECT 'alert_topic', shard_id, offset_no, broker_time FROM alert_topic
)
WINDOW one_shard AS (PARTITION BY topic, shard_id ORDER BY offset_no)
QUALIFY missing > 0
