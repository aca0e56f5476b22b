-- uses: web_requests
SELECT host, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end,
       access_code, access_path, access_agent, count(*) AS count
FROM web_requests
GROUP BY ALL
