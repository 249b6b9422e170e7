-- uses: alerts
WITH filled AS (
    SELECT shard_id, offset_no, coalesce(level, 'UNKNOWN') AS level,
        string_split(coalesce(logger, 'UNKNOWN'), '.')[-1] AS short_logger, coalesce(message, 'UNKNOWN') AS message,
        coalesce(client_ip, 'UNKNOWN') AS client_ip, coalesce(bytes_sent, 0) AS bytes_sent,
        coalesce(score, 0) AS score, threat
    FROM alerts
)
SELECT *,
    concat_ws(
        ' | ', threat, printf('%.2f', score), client_ip || repeat(' ', 15 - length(client_ip)),
        printf('%8d', bytes_sent), short_logger, message
    ) AS summary
FROM filled
