-- uses: stored_events
SELECT
    CASE
        WHEN regexp_matches(message, 'status 401|Login attempt') THEN 'brute_force'
        WHEN regexp_matches(message, 'SQL|UNION|SELECT') THEN 'sql_injection'
        WHEN bytes_sent > 1000000 THEN 'data_exfiltration'
        WHEN regexp_matches(lower(message), 'denied|blocked') THEN 'reconnaissance'
        ELSE 'anomalous_pattern'
    END AS threat,
    count(*) FILTER (is_anomaly = 1) AS attack_events, count(*) FILTER (is_anomaly = 0) AS benign_events,
    count(*) FILTER (is_anomaly IS NULL) AS unlabelled_events, coalesce(avg(is_anomaly), 0) AS attack_precision,
    coalesce(attack_events / nullif((SELECT sum(is_anomaly) FROM stored_events), 0), 0) AS attack_coverage
FROM stored_events
GROUP BY threat
