-- uses: measure_values
WITH placed AS (
    SELECT *, minute_start - to_minutes(unnest(range(window_minutes))) AS window_start
    FROM measure_values
    JOIN alert_rules ON measure = measure_name AND starts_with(hostname, coalesce(host_prefix, ''))
    WHERE comparison IN ('>', '<') AND isfinite(threshold)
      AND slide_minutes BETWEEN 1 AND window_minutes AND window_minutes <= 1440
)
SELECT rule_id, hostname, window_start, window_start + to_minutes(window_minutes) AS window_end,
       count(*) AS value_count, avg(value) AS mean_value
FROM placed
WHERE epoch(window_start)::BIGINT % (60 * slide_minutes) = 0
GROUP BY rule_id, hostname, window_start, window_minutes, comparison, threshold
HAVING if(comparison = '>', mean_value > threshold, mean_value < threshold)
