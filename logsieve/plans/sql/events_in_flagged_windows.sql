-- uses: topic_verdicts
SELECT shard_id, offset_no, event_time, e.client_ip, e.level, count(*)::INTEGER AS flagged_windows, max(score) AS score,
    list_sort(list_distinct(json_keys(any_value(readable)))) AS field_names
FROM topic_members AS e
JOIN topic_verdicts AS w
    ON e.window_start = w.window_start
    AND e.client_ip IS NOT DISTINCT FROM w.client_ip
    AND e.level = w.level
WHERE w.delivery_start IS NULL AND model_name = 'live' AND flagged
GROUP BY shard_id, offset_no, event_time, e.client_ip, e.level
