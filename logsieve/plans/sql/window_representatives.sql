-- uses: topic_members
SELECT window_start, client_ip, level, max(ts_text) AS lexical_key, max(payload) AS lexical_payload,
    last(ts_text ORDER BY event_time, payload) AS latest_key, last(payload ORDER BY event_time, payload) AS latest_payload,
    lexical_payload = latest_payload AS same_payload
FROM topic_members
GROUP BY window_start, client_ip, level
