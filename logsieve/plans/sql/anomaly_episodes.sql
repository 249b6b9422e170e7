-- uses: stored_verdicts
WITH marked AS (
    SELECT window_start, client_ip, level, score,
        coalesce(window_start > lag(window_start) OVER in_order + INTERVAL 10 SECOND, true) AS opens
    FROM stored_verdicts
    WHERE model_name = 'live' AND flagged
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY window_start)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY window_start) AS episode FROM marked
)
SELECT w.client_ip, min(w.window_start) AS episode_start, max(w.window_start) + INTERVAL 10 SECOND AS episode_end,
    count(DISTINCT (w.window_start, w.level)) AS windows, max(score) AS peak_score, count(DISTINCT seq) AS event_count
FROM numbered AS w
JOIN stored_members AS e
    ON e.window_start = w.window_start
    AND e.client_ip IS NOT DISTINCT FROM w.client_ip
    AND e.level = w.level
GROUP BY w.client_ip, episode
