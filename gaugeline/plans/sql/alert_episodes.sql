-- uses: current_alerts
WITH marked AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY hostname ORDER BY window_start)
                  > INTERVAL 2 MINUTE AS opens
    FROM current_alerts
    WHERE hostname IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hostname ORDER BY window_start) AS episode
    FROM marked
)
SELECT hostname, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 2 MINUTE AS episode_end,
       count(*) AS windows, max(avg_dsk_total_writ) AS peak_dsk_total_writ
FROM numbered
GROUP BY hostname, episode
