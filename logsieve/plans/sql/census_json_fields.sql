-- uses: line_fields
SELECT holder, key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS records, min(broker_time) AS first_seen,
    CASE holder
        WHEN 'top' THEN key IN ('@timestamp', 'level', 'thread', 'logger', 'message', 'context')
        ELSE key IN ('client_ip', 'bytes_sent')
    END AS declared
FROM line_fields JOIN raw_lines USING (origin, shard_id, offset_no)
WHERE origin = 'log_topic'
GROUP BY ALL
