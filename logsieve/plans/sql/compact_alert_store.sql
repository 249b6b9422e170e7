-- uses: alerts
SELECT shard_id, offset_no, coalesce(event_time, broker_time)::DATE AS alert_date, client_ip, event_time, score
FROM alerts
