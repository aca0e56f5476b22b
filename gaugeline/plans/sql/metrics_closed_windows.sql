-- uses: metric_samples, timely_window_means
SELECT *
FROM timely_window_means
WHERE window_end <= (SELECT max(event_time) - INTERVAL 3 MINUTE FROM metric_samples)
