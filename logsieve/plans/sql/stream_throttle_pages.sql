-- uses: alerts
WITH RECURSIVE queue AS (
    SELECT shard_id, offset_no, coalesce(client_ip, 'UNKNOWN') AS client, broker_time,
        row_number() OVER (PARTITION BY client ORDER BY broker_time, shard_id, offset_no) AS place
    FROM alerts
),
pages AS (
    SELECT *, 1::BIGINT AS page_no, 0::BIGINT AS muted_before FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.*, page_no + 1, queue.place - pages.place - 1
    FROM pages JOIN queue ON queue.client = pages.client AND queue.broker_time >= pages.broker_time + INTERVAL 5 MINUTE
    QUALIFY queue.place = min(queue.place) OVER (PARTITION BY queue.client)
)
SELECT shard_id, offset_no, client AS client_ip, broker_time, page_no, muted_before FROM pages
