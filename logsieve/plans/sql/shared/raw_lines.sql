-- Every JSON line of the archive. A file and a line number take the place of a shard and an offset.
-- DuckDB refuses an escape of half a surrogate pair, so `readable` has the question mark that Spark reads it as.
SELECT *,
    regexp_replace(
        regexp_replace(
            payload, '(\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w)|\\ud[89a-f][\da-f]{2}',
            chr(1114110) || '\1' || chr(1114111), 'gi'
        ).replace(chr(1114110) || chr(1114111), '?'),
        '[\x{10FFFE}\x{10FFFF}]', '', 'g'
    ) AS readable,
    CASE WHEN json_valid(readable) THEN json_type(readable) = 'OBJECT' ELSE false END AS is_object
FROM (
    SELECT 'log_topic' AS origin, shard_id, offset_no, broker_time, payload FROM log_topic
    UNION ALL
    SELECT 'alert_topic', shard_id, offset_no, broker_time, payload FROM alert_topic
    UNION ALL
    SELECT 'log_file_lines', file_id, line_no, NULL, line_text FROM log_file_lines
)
