-- uses: metric_samples, web_requests
SELECT 'metrics' AS feed, sender AS machine, message_id, received_at, event_time FROM metric_samples
UNION ALL
SELECT 'access', web_server, message_id, received_at, ts FROM web_requests
