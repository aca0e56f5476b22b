-- uses: web_requests
SELECT host, minute_start AS window_start, access_path, access_agent, count(*) AS count
FROM web_requests
WHERE access_code = 404
GROUP BY ALL
HAVING count(*) > 2
