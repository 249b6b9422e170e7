-- uses: stored_verdicts
WITH scores AS (
    SELECT window_start, client_ip, level,
        max(score) FILTER (model_name = 'live') AS old_score, max(score) FILTER (model_name = 'candidate') AS new_score
    FROM stored_verdicts
    WHERE tumbling AND flagged
    GROUP BY ALL
)
SELECT window_start, client_ip, level,
    CASE WHEN old_score IS NULL THEN 'inserted' WHEN new_score IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    old_score, new_score
FROM scores
