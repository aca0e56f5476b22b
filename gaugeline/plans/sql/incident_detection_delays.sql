-- uses: window_means
WITH tickets AS (
    SELECT incident_id, hostname, fault, make_timestamp(epoch_us(started_at)) AS started,
           coalesce(make_timestamp(epoch_us(ended_at)), started + INTERVAL 10 MINUTE) AS ended
    FROM host_incidents
), alerts AS (
    SELECT *, CASE WHEN avg_dsk_total_writ > 1000000 THEN 'dsk_total_writ'
                   WHEN avg_cpu_usage_total > 50 THEN 'cpu_usage_total' END AS broken
    FROM window_means
    WHERE broken IS NOT NULL
)
SELECT incident_id, tickets.hostname, fault, started AS started_at,
       arg_min(broken, window_end) AS measure,
       min(window_end) AS alerted_at,
       date_diff('second', started, min(window_end)) AS delay_seconds
FROM tickets LEFT JOIN alerts
  ON tickets.hostname = alerts.hostname AND window_end > started AND window_start < ended
GROUP BY 1, 2, 3, 4
