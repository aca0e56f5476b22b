-- uses: cpu_minutes
SELECT hostname, minute_start, minute_mean AS cpu_usage_total, false AS filled FROM cpu_minutes
UNION ALL
SELECT hostname, minute_start + to_minutes(step),
       minute_mean + (next_mean - minute_mean) * step / distance, true
FROM (SELECT *, lead(minute_mean) OVER host AS next_mean,
             date_diff('minute', minute_start, lead(minute_start) OVER host) AS distance
      FROM cpu_minutes
      WINDOW host AS (PARTITION BY hostname ORDER BY minute_start))
JOIN range(1, 11) AS steps(step) ON step < distance AND distance <= 11
