-- uses: line_fields
WITH decoded AS (
    SELECT origin, shard_id, offset_no,
        max(value ->> '$') FILTER (holder = 'top' AND key = '@timestamp') AS ts_text,
        max(value ->> '$') FILTER (holder = 'top' AND key = 'level') AS level,
        max(value ->> '$') FILTER (holder = 'top' AND key = 'thread') AS thread,
        max(value ->> '$') FILTER (holder = 'top' AND key = 'logger') AS logger,
        max(value ->> '$') FILTER (holder = 'top' AND key = 'message') AS message,
        max(value ->> '$') FILTER (holder = 'context' AND key = 'client_ip') AS client_ip,
        max(try_cast(value ->> '$' AS BIGINT))
            FILTER (holder = 'context' AND key = 'bytes_sent' AND type IN ('BIGINT', 'UBIGINT')) AS bytes_sent,
        max(try_cast(value ->> '$' AS DOUBLE))
            FILTER (holder = 'top' AND key = 'anomaly_score' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS score
    FROM line_fields
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN regexp_full_match(
            ts_text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
        ) AND NOT starts_with(ts_text, '0000')
        THEN timezone('UTC', try_cast(regexp_replace(ts_text, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ))
    END AS event_time
FROM raw_lines LEFT JOIN decoded USING (origin, shard_id, offset_no)
