-- uses: web_requests
WITH counts AS (
    SELECT web_server,
           time_bucket(INTERVAL 5 MINUTE, if(abs(date_diff('second', ts, received_at)) <= 86400,
                                             ts, received_at)) AS window_start,
           count(*) AS counted
    FROM web_requests
    WHERE web_server IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT web_server,
           unnest(generate_series(min(window_start), max(window_start) + INTERVAL 1 HOUR,
                                  INTERVAL 5 MINUTE)) AS window_start
    FROM counts
    GROUP BY web_server
)
SELECT web_server, window_start, coalesce(counted, 0) AS requests,
       avg(requests) OVER (
           PARTITION BY web_server ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
       ) AS expected
FROM windows LEFT JOIN counts USING (web_server, window_start)
QUALIFY requests < expected / 4
    AND window_start + INTERVAL 5 MINUTE <= (SELECT max(received_at) FROM access_rows)
