-- uses: alerts
WITH filled AS (
    SELECT shard_id, offset_no, ts_text, coalesce(level, 'UNKNOWN') AS level,
        coalesce(client_ip, 'UNKNOWN') AS client_ip, coalesce(logger, 'UNKNOWN') AS logger,
        coalesce(message, '') AS message
    FROM alerts
)
SELECT *,
    regexp_replace(
        concat('[', coalesce(ts_text, 'no time'), '] ', level, ' alert for ', client_ip, ' from ', logger, ': ', message),
        '[\p{Cc}\p{Zl}\p{Zp}]', ' ', 'g'
    ) AS notice
FROM filled
