-- uses: web_requests
WITH counted AS (
    SELECT web_server, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
           count(*) FILTER (access_code = 404) AS not_found,
           count(*) FILTER (access_code BETWEEN 500 AND 599) AS server_errors,
           sum(greatest(access_size, 0))::BIGINT AS bytes_sent
    FROM web_requests
    GROUP BY ALL
)
SELECT *, server_errors / requests AS error_rate,
       sum(server_errors) OVER last_hour / sum(requests) OVER last_hour AS hour_error_rate
FROM counted
WINDOW last_hour AS (PARTITION BY web_server ORDER BY window_start
                     RANGE INTERVAL 55 MINUTE PRECEDING)
