-- uses: parsed_lines
SELECT *,
    CASE
        WHEN regexp_matches(message, 'status 401|Login attempt') THEN 'brute_force'
        WHEN regexp_matches(message, 'SQL|UNION|SELECT') THEN 'sql_injection'
        WHEN bytes_sent > 1000000 THEN 'data_exfiltration'
        WHEN regexp_matches(lower(message), 'denied|blocked') THEN 'reconnaissance'
        ELSE 'anomalous_pattern'
    END AS threat
FROM parsed_lines
WHERE origin = 'alert_topic' AND is_object
