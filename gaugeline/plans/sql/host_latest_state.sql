-- uses: named_samples
SELECT hostname, min(event_time) OVER host AS first_seen, event_time AS last_seen,
       count(*) OVER host AS samples, message_id,
       cpu_usage_total, dsk_total_writ, dsk_total_read, mem_usage_used
FROM named_samples
WINDOW host AS (PARTITION BY hostname)
QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY event_time DESC, message_id DESC) = 1
