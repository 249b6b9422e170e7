-- uses: stored_events
-- Each accepted event once for either sliding window that holds it. Every other sliding window is a tumbling one.
SELECT *, epoch(window_start)::BIGINT % 10 = 0 AS tumbling
FROM (
    SELECT stored_events.*, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(back) AS window_start
    FROM stored_events, (VALUES (0), (5)) AS steps(back)
    WHERE event_time IS NOT NULL
)
