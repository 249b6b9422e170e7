-- uses: topic_members
-- Each window after every delivery that gave it an event, and, with no delivery, over the whole topic at once.
WITH in_time AS (
    SELECT * FROM topic_members WHERE NOT ahead AND coalesce(window_start + INTERVAL 10 SECOND > cutoff, true)
),
counted AS (
    SELECT touched.delivery_start AS as_of, member.*
    FROM (SELECT DISTINCT window_start, client_ip, level, delivery_start FROM in_time) AS touched
    JOIN in_time AS member
        ON member.window_start = touched.window_start
        AND member.client_ip IS NOT DISTINCT FROM touched.client_ip
        AND member.level IS NOT DISTINCT FROM touched.level
        AND member.delivery_start <= touched.delivery_start
    UNION ALL
    SELECT NULL, * FROM topic_members
)
SELECT window_start, client_ip, level, as_of AS delivery_start, count(*) AS event_count, count(message) AS log_count,
    avg(bytes_sent) AS avg_bytes, max(length(message))::INTEGER AS max_length,
    max(ts_text) AS record_key, max(payload) AS source_payload
FROM counted
GROUP BY window_start, client_ip, level, as_of
