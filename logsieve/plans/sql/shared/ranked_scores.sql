-- uses: live_scores
-- Each score with the whole percentage of scores at or below it: overall, and in its day, cluster and client.
SELECT *,
    100 * count(*) OVER (ORDER BY score) // count(*) OVER () AS overall,
    100 * count(*) OVER (PARTITION BY window_date ORDER BY score) // count(*) OVER (PARTITION BY window_date) AS in_day,
    100 * count(*) OVER (PARTITION BY cluster ORDER BY score) // count(*) OVER (PARTITION BY cluster) AS in_cluster,
    100 * count(*) OVER (PARTITION BY client_ip ORDER BY score) // count(*) OVER (PARTITION BY client_ip) AS in_client
FROM live_scores
