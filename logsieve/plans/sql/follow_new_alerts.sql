-- uses: alerts
SELECT shard_id, offset_no, CASE WHEN broker_time < '2025-01-01' THEN 1 ELSE 2 END AS resume_no,
    coalesce(client_ip, 'UNKNOWN') AS client_ip, coalesce(message, 'UNKNOWN') AS message, coalesce(score, 0) AS score,
    threat
FROM alerts
WHERE broker_time >= '2024-12-30'
