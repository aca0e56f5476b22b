-- uses: current_alerts
WITH in_alert AS (
    SELECT DISTINCT hostname, date_trunc('minute', window_start) + to_minutes(ahead) AS minute_start
    FROM current_alerts, range(2) AS offsets(ahead)
    WHERE hostname IS NOT NULL
), stormy AS (
    SELECT minute_start, count(*) AS hosts,
           minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS storm
    FROM in_alert
    GROUP BY minute_start
    HAVING hosts >= 3 AND 4 * hosts >= (SELECT count(DISTINCT hostname) FROM in_alert)
)
SELECT min(minute_start) AS storm_start, max(minute_start) + INTERVAL 1 MINUTE AS storm_end,
       max(hosts) AS peak_hosts, count(DISTINCT hostname) AS hosts_involved
FROM stormy JOIN in_alert USING (minute_start)
GROUP BY storm
