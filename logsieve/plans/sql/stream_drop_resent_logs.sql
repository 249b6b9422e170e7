-- uses: topic_records
SELECT shard_id, offset_no, broker_time, event_time, payload
FROM topic_records
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY broker_time, shard_id, offset_no) = 1
