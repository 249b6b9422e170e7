-- uses: topic_verdicts
WITH closed AS (
    SELECT * FROM topic_verdicts
    WHERE delivery_start IS NOT NULL AND model_name = 'live'
        AND window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM topic_members WHERE NOT ahead)
    QUALIFY delivery_start = max(delivery_start) OVER (PARTITION BY window_start, client_ip, level)
)
SELECT w.window_start, w.client_ip, w.level, log_count, score, ts_text AS record_key, payload AS source_payload
FROM closed AS w
JOIN topic_members AS e
    ON e.window_start = w.window_start AND e.client_ip IS NOT DISTINCT FROM w.client_ip AND e.level = w.level
WHERE flagged AND NOT ahead AND e.delivery_start <= w.delivery_start
QUALIFY row_number() OVER (PARTITION BY w.window_start, w.client_ip, w.level ORDER BY event_time DESC, payload DESC) = 1
