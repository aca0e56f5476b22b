-- uses: named_samples
WITH trusted AS (
    SELECT hostname, mem_usage_used::DOUBLE AS used,
           used + mem_usage_buff + mem_usage_free + mem_usage_cach AS total,
           epoch(event_time - max(event_time) OVER (PARTITION BY hostname)) / 3600 AS age
    FROM named_samples
    WHERE total IS NOT NULL
      AND event_time BETWEEN received_at - INTERVAL 7 DAY AND received_at + INTERVAL 7 DAY
)
SELECT hostname, count(*) AS samples,
       if(min(used) = max(used), 0, regr_slope(used, age)) AS bytes_per_hour,
       regr_intercept(used, age) AS fitted_used,
       max(total) AS capacity,
       CASE WHEN bytes_per_hour > 0 THEN greatest((capacity - fitted_used) / bytes_per_hour, 0) END
           AS hours_to_full
FROM trusted
GROUP BY hostname
HAVING count(DISTINCT age) >= 30
