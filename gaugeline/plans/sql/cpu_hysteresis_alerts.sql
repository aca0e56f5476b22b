-- uses: cpu_minutes
WITH marked AS (
    SELECT *,
           last_value(CASE WHEN minute_mean > 50 THEN true WHEN minute_mean < 30 THEN false END
                      IGNORE NULLS) OVER (PARTITION BY hostname ORDER BY minute_start) AS is_open,
           min(minute_start) FILTER (minute_mean < 30)
               OVER (PARTITION BY hostname ORDER BY minute_start DESC) AS closed_at
    FROM cpu_minutes
)
SELECT hostname, min(minute_start) AS opened_at, closed_at, count(*) AS minutes,
       max(minute_mean) AS peak_cpu
FROM marked
WHERE is_open
GROUP BY ALL
