-- uses: file_lines
SELECT CASE WHEN NOT is_object THEN 'malformed' WHEN event_time IS NULL THEN 'timeless' ELSE 'accepted' END AS outcome,
    event_time::DATE AS event_date, count(*) AS line_count, sum(strlen(payload))::BIGINT AS text_bytes,
    count(DISTINCT client_ip) AS clients
FROM file_lines
GROUP BY ALL
