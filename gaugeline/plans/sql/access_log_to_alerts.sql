-- uses: log_fields
SELECT host, date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       path AS access_path, agent AS access_agent, count(*) AS count
FROM log_fields
WHERE code = '404' AND ts IS NOT NULL
GROUP BY ALL
HAVING count(*) > 2
