-- uses: window_samples
SELECT hostname, window_start, window_end, count(*) AS samples,
       avg(cpu_usage_total) AS avg_cpu_usage_total,
       avg(dsk_total_writ) AS avg_dsk_total_writ,
       avg(dsk_total_read) AS avg_dsk_total_read,
       avg(mem_usage_used) AS avg_mem_usage_used
FROM window_samples
WHERE in_time
GROUP BY ALL
