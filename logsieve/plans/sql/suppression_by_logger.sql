-- uses: live_scores
SELECT logger,
    CASE
        WHEN event_time IS NULL THEN 'timeless'
        WHEN score IS NULL THEN 'unscorable'
        WHEN flagged THEN 'forwarded'
        ELSE 'suppressed'
    END AS fate,
    count(*) AS event_count, count(*) FILTER (e.is_anomaly = 1) AS attack_events,
    count(*) FILTER (e.is_anomaly = 0) AS benign_events
FROM stored_events AS e
LEFT JOIN live_scores AS w
    ON w.window_start = time_bucket(INTERVAL 10 SECOND, event_time)
    AND w.client_ip IS NOT DISTINCT FROM e.client_ip
    AND w.level = e.level
GROUP BY ALL
