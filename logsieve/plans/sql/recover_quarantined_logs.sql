-- uses: topic_records, models
WITH members AS (
    SELECT *, coalesce(event_time > broker_time + INTERVAL 1 MINUTE, true) AS recovered,
        time_bucket(INTERVAL 5 SECOND, if(recovered, broker_time, event_time)) - to_seconds(back) AS window_start
    FROM topic_records, (VALUES (0), (5)) AS steps(back)
    WHERE is_object
),
windows AS (
    SELECT window_start, client_ip, level, afterwards, count(*) FILTER (recovered) AS recovered_events,
        count(*) AS event_count, count(message) AS log_count, avg(bytes_sent) AS avg_bytes,
        max(length(message)) AS max_length
    FROM members, (VALUES (false), (true)) AS phases(afterwards)
    WHERE afterwards OR NOT recovered
    GROUP BY ALL
),
scored AS (
    SELECT windows.*, list_position(levels, level) - 1 AS level_idx,
        CASE WHEN level_idx + avg_bytes + max_length IS NOT NULL THEN list_transform(
            [level_idx::DOUBLE, log_count, avg_bytes, max_length],
            lambda x, i: CASE WHEN deviations[i] = 0 THEN 0 ELSE x / deviations[i] END
        ) END AS vector,
        list_min(list_transform(centres, lambda c: list_distance(c, vector))) AS score,
        coalesce(score > threshold, false) AS flagged
    FROM windows, models
    WHERE model_name = 'live'
)
SELECT window_start, client_ip, level, max(recovered_events) AS recovered_events, max(event_count) AS event_count,
    max(score) FILTER (NOT afterwards) AS old_score, max(score) FILTER (afterwards) AS new_score,
    CASE sum(flagged::INTEGER * if(afterwards, 1, -1))
        WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' ELSE 'none'
    END AS change
FROM scored
GROUP BY window_start, client_ip, level
HAVING max(recovered_events) > 0
