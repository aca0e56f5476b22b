-- uses: named_samples
SELECT hostname, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY hostname ORDER BY event_time) AS resumed_at,
       date_diff('second', last_seen, coalesce(resumed_at, max(event_time) OVER ()))
           AS silent_seconds
FROM (SELECT DISTINCT hostname, event_time FROM named_samples)
QUALIFY silent_seconds > 120
