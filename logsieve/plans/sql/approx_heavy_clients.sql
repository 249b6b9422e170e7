SELECT context.client_ip AS client_ip, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM app_logs
WHERE context.client_ip IS NOT NULL
GROUP BY context.client_ip
QUALIFY 200 * estimated_events >= total_events
