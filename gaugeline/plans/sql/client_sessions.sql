-- uses: web_requests
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY host, access_agent ORDER BY ts)
                  > INTERVAL 30 MINUTE AS opens
    FROM web_requests
    WHERE host IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host, access_agent ORDER BY ts) AS visit
    FROM marked
)
SELECT host, access_agent AS agent, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS requests, count(*) FILTER (access_code = 404) AS not_found,
       sum(greatest(access_size, 0))::BIGINT AS bytes_sent
FROM numbered
GROUP BY host, access_agent, visit
