-- uses: web_requests
SELECT minute_start AS window_start, access_code, count(*) AS requests,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM web_requests
GROUP BY ALL
