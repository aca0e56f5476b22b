-- uses: named_samples
WITH means AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, hostname,
           avg(dsk_total_writ) AS mean
    FROM named_samples
    WHERE dsk_total_writ IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY mean DESC, hostname)::INT AS rank,
       hostname, mean AS avg_dsk_total_writ,
       CASE WHEN sum(mean) OVER fleet > 0 THEN mean / sum(mean) OVER fleet END AS fleet_share
FROM means
WINDOW fleet AS (PARTITION BY window_start)
QUALIFY rank <= 3
