-- uses: named_samples
WITH means AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, hostname,
           avg(cpu_usage_total) AS host_mean
    FROM named_samples
    WHERE cpu_usage_total IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(host_mean) OVER (PARTITION BY window_start) AS fleet_median
    FROM means
    QUALIFY count(*) OVER (PARTITION BY window_start) >= 4
)
SELECT *, median(abs(host_mean - fleet_median)) OVER (PARTITION BY window_start) AS fleet_mad,
       (host_mean - fleet_median) / greatest(1.4826 * fleet_mad, 1) AS score
FROM centred
QUALIFY abs(score) > 3.5
