-- uses: access_rows
SELECT web_server, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) - count(record) AS malformed,
       count(record) - count(ts) AS bad_time,
       count(record) - count(*) FILTER (access_code BETWEEN 100 AND 599) AS bad_code,
       count(record) - count(*) FILTER (host <> '') AS no_host,
       count(record) - count(*) FILTER (access_path <> '') AS no_path,
       count(ts) FILTER (access_code BETWEEN 100 AND 599 AND host <> '' AND access_path <> '')
           AS clean
FROM access_rows
GROUP BY ALL
