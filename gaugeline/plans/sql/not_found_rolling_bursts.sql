-- uses: web_requests
SELECT DISTINCT host, access_path, access_agent, ts,
       count(*) OVER (PARTITION BY host, access_path, access_agent
                      ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING) AS rolling_count,
       count(*) OVER (PARTITION BY host, access_path, access_agent, minute_start) <= 2
           AS missed_by_minute_rule
FROM web_requests
WHERE access_code = 404
QUALIFY rolling_count > 2
