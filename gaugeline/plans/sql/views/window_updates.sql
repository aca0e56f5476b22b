-- uses: window_samples
SELECT gain.poll_no, gain.hostname, gain.window_start, window_end, count(*) AS samples,
       avg(cpu_usage_total) AS avg_cpu_usage_total,
       avg(dsk_total_writ) AS avg_dsk_total_writ,
       avg(dsk_total_read) AS avg_dsk_total_read,
       avg(mem_usage_used) AS avg_mem_usage_used
FROM (SELECT DISTINCT poll_no, hostname, window_start FROM window_samples WHERE in_time) AS gain
JOIN window_samples AS so_far
  ON so_far.hostname IS NOT DISTINCT FROM gain.hostname
 AND so_far.window_start = gain.window_start
 AND so_far.poll_no <= gain.poll_no
WHERE in_time
GROUP BY ALL
