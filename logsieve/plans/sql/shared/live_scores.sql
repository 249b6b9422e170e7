-- uses: stored_verdicts
SELECT *, window_start::DATE AS window_date
FROM stored_verdicts
WHERE tumbling AND model_name = 'live' AND score IS NOT NULL
