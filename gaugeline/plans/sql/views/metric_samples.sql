-- uses: metric_rows
SELECT *, date_trunc('minute', event_time) AS minute_start
FROM metric_rows
WHERE event_time IS NOT NULL
