-- uses: alerts
SELECT shard_id, offset_no, coalesce(event_time, broker_time)::DATE AS alert_date,
    strftime(alert_date, 'alerts-%Y.%m.%d') AS bucket_name,
    [
        name FOR name IN list_sort(list_distinct(json_keys(readable)))
        IF name NOT IN ('features', 'raw_features', 'level_idx', 'logger_idx', 'cluster_prediction')
    ] AS field_names,
    score
FROM alerts
