-- uses: web_requests, named_samples
WITH reported AS (
    SELECT hostname, event_time, cpu_usage_total, dsk_total_writ
    FROM named_samples
    QUALIFY message_id = max(message_id) OVER (PARTITION BY hostname, event_time)
), paired AS (
    SELECT *, event_time >= ts - INTERVAL 30 SECOND AS fresh
    FROM web_requests ASOF LEFT JOIN reported ON web_server = hostname AND ts >= event_time
)
SELECT message_id, web_server, ts, access_code,
       CASE WHEN fresh THEN event_time END AS sample_time,
       CASE WHEN fresh THEN cpu_usage_total END AS cpu_usage_total,
       CASE WHEN fresh THEN dsk_total_writ END AS dsk_total_writ
FROM paired
