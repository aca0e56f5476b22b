-- uses: log_fields
SELECT line_id, 'tp-apache-access' AS topic, host, "user", method, path, code, size, referer, agent,
       time, strftime(ts, '%Y/%m/%d %H:%M:%S') AS timestamp
FROM log_fields
WHERE ts IS NOT NULL
