-- uses: live_scores
WITH days AS (
    SELECT window_date, count(*) AS windows, avg(flagged::INTEGER) AS flagged_share,
        [avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4])] AS mean_vector
    FROM live_scores
    GROUP BY window_date
),
differences AS (
    SELECT today.window_date,
        count(*) FILTER (s.window_date = today.window_date) OVER up_to_score / today.windows
        - count(*) FILTER (s.window_date = yesterday.window_date) OVER up_to_score / yesterday.windows AS difference
    FROM days AS today
    JOIN days AS yesterday ON yesterday.window_date = today.window_date - 1
    JOIN live_scores AS s ON s.window_date BETWEEN yesterday.window_date AND today.window_date
    WINDOW up_to_score AS (PARTITION BY today.window_date ORDER BY score)
)
SELECT *, (SELECT max(abs(difference)) FROM differences WHERE window_date = days.window_date) AS score_shift
FROM days
