-- uses: window_updates
SELECT poll_no, hostname, window_start,
       CASE WHEN alerts AND alerted THEN 'updated' WHEN alerts THEN 'raised' ELSE 'cleared' END
           AS change,
       samples, avg_dsk_total_writ
FROM (SELECT *, avg_dsk_total_writ > 1000000 AS alerts,
             lag(alerts) OVER (PARTITION BY hostname, window_start ORDER BY poll_no) AS alerted
      FROM window_updates)
WHERE alerts OR alerted
