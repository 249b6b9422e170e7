-- uses: topic_records
SELECT shard_id, offset_no, ts_text, event_time, level, thread, logger, message, client_ip, bytes_sent,
    length(message)::INTEGER AS message_length,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN ts_text IS NULL THEN 'missing_timestamp'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reject_reason
FROM topic_records
