-- The stored logs with their event time and their label.
SELECT seq, ts_text, level, thread, logger, message, context.client_ip AS client_ip, context.bytes_sent AS bytes_sent,
    (SELECT max(is_anomaly) FROM app_log_labels WHERE seq = app_logs.seq AND is_anomaly IN (0, 1)) AS is_anomaly,
    CASE
        WHEN regexp_full_match(
            ts_text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
        ) AND NOT starts_with(ts_text, '0000')
        THEN timezone('UTC', try_cast(regexp_replace(ts_text, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ))
    END AS event_time
FROM app_logs
