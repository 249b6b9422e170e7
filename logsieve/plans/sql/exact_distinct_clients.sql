-- uses: stored_events
SELECT grain, date_trunc(nullif(grain, 'all'), event_time)::TIMESTAMP AS period_start, count(*) AS event_count,
    count(DISTINCT client_ip) AS clients
FROM stored_events, (VALUES ('hour'), ('day'), ('all')) AS grains(grain)
WHERE event_time IS NOT NULL AND client_ip IS NOT NULL
GROUP BY ALL
