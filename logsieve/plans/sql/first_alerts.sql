SELECT row_number() OVER (ORDER BY broker_time, shard_id, offset_no)::INTEGER AS place, shard_id, offset_no,
    broker_time, record_key, payload
FROM alert_topic
QUALIFY place <= 10
