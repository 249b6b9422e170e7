-- uses: alerts, stored_events
SELECT shard_id, offset_no, a.client_ip, a.event_time, count(seq) AS context_events,
    count(*) FILTER (e.level = 'ERROR') AS error_events, coalesce(sum(e.bytes_sent), 0)::BIGINT AS context_bytes,
    min(e.event_time) AS first_time, max(e.event_time) AS last_time
FROM alerts AS a
LEFT JOIN stored_events AS e
    ON e.client_ip = a.client_ip
    AND e.event_time >= a.event_time - INTERVAL 30 SECOND
    AND e.event_time <= a.event_time + INTERVAL 30 SECOND
WHERE a.event_time IS NOT NULL AND a.client_ip IS NOT NULL
GROUP BY ALL
