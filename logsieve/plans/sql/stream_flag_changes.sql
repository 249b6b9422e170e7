-- uses: topic_verdicts
SELECT window_start, client_ip, level, delivery_start, CASE WHEN flagged THEN 'raised' ELSE 'cleared' END AS change,
    score
FROM topic_verdicts
WHERE delivery_start IS NOT NULL AND model_name = 'live'
QUALIFY coalesce(flagged, false)
    <> coalesce(lag(flagged) OVER (PARTITION BY window_start, client_ip, level ORDER BY delivery_start), false)
