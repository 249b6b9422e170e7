-- uses: alerts, stored_events
SELECT shard_id, offset_no, a.event_time, a.client_ip, a.level, a.message,
    CASE WHEN count(seq) > 0 THEN 'altered' ELSE 'no_such_event' END AS reason
FROM alerts AS a
LEFT JOIN stored_events AS e ON e.event_time = a.event_time AND e.client_ip IS NOT DISTINCT FROM a.client_ip
WHERE a.event_time IS NOT NULL
GROUP BY shard_id, offset_no, a.event_time, a.client_ip, a.level, a.message
HAVING count(seq) FILTER (e.level IS NOT DISTINCT FROM a.level AND e.message IS NOT DISTINCT FROM a.message) = 0
