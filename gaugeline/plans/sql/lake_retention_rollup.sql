-- uses: metric_text, named_samples
WITH lake AS (
    SELECT *, event_time < (SELECT date_trunc('month', max(received_at)) FROM metric_text) AS expired
    FROM named_samples
    WHERE hostname <> ''
)
SELECT hostname, 'raw' AS resolution, event_time AS ts, 1::BIGINT AS samples,
       cpu_usage_total, dsk_total_writ, dsk_total_read, mem_usage_used
FROM lake
WHERE NOT expired
UNION ALL
SELECT hostname, '5min', time_bucket(INTERVAL 5 MINUTE, event_time), count(*),
       avg(cpu_usage_total), avg(dsk_total_writ), avg(dsk_total_read), avg(mem_usage_used)
FROM lake
WHERE expired
GROUP BY ALL
