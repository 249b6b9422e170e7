-- uses: stored_verdicts
SELECT w.window_start, w.client_ip, w.level, score, seq, event_time, logger, message, bytes_sent,
    event_time::DATE AS alert_date
FROM stored_verdicts AS w
JOIN stored_members AS e
    ON e.window_start = w.window_start
    AND e.client_ip IS NOT DISTINCT FROM w.client_ip
    AND e.level = w.level
WHERE model_name = 'live' AND flagged
QUALIFY row_number() OVER (PARTITION BY w.window_start, w.client_ip, w.level ORDER BY event_time DESC, seq DESC) = 1
