-- uses: named_samples
WITH readings AS (
    SELECT hostname, strftime(event_time, '%Y%m') AS month, event_time,
           avg(dsk_total_writ) FILTER (dsk_total_writ >= 0) AS written,
           avg(dsk_total_read) FILTER (dsk_total_read >= 0) AS read,
           avg(net_total_recv) FILTER (net_total_recv >= 0) AS received,
           avg(net_total_send) FILTER (net_total_send >= 0) AS sent
    FROM named_samples
    WHERE hostname != ''
    GROUP BY ALL
), percentiles AS (
    SELECT hostname, month, rate AS p95_send_rate
    FROM (SELECT hostname, month, avg(sent) AS rate
          FROM readings GROUP BY 1, 2, time_bucket(INTERVAL 5 MINUTE, event_time))
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hostname, month ORDER BY rate)
        = ceil(95 * count(*) OVER (PARTITION BY hostname, month) / 100)
)
SELECT hostname, month, count(*) AS readings,
       10 * sum(written) AS bytes_written, 10 * sum(read) AS bytes_read,
       10 * sum(received) AS bytes_received, 10 * sum(sent) AS bytes_sent, p95_send_rate
FROM readings LEFT JOIN percentiles USING (hostname, month)
GROUP BY ALL
