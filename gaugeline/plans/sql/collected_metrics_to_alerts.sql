-- uses: stamped_metrics
WITH numbers AS (
    SELECT hostname, try_strptime(time, '%Y/%m/%d %H:%M:%S') AS event_time,
           nullif(nullif(TRY_CAST(regexp_extract(
               COLUMNS('^(cpu|mem|dsk)_'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
           ) AS FLOAT), 'inf'::FLOAT), '-inf'::FLOAT)
    FROM stamped_metrics
    WHERE time SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'
)
SELECT hostname,
       date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 2 MINUTE AS window_end,
       count(*) AS samples,
       avg(cpu_usage_usr + cpu_usage_sys + cpu_usage_wai + cpu_usage_hiq + cpu_usage_siq)
           AS avg_cpu_usage_total,
       avg(dsk_total_writ) AS avg_dsk_total_writ,
       avg(dsk_total_read) AS avg_dsk_total_read,
       avg(mem_usage_used) AS avg_mem_usage_used
FROM numbers, range(2) AS offsets(back)
WHERE event_time IS NOT NULL
GROUP BY 1, 2
HAVING avg_dsk_total_writ > 1000000
