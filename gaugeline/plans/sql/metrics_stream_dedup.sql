-- uses: metric_samples
SELECT message_id, poll_no, hostname, event_time, cpu_usage_total, dsk_total_writ
FROM metric_samples
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY poll_no, message_id) = 1
