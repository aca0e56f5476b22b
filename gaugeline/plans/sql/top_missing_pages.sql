-- uses: web_requests
WITH counted AS (
    SELECT date_trunc('hour', ts) AS hour_start, page, count(*) AS requests,
           count(DISTINCT host) AS distinct_hosts
    FROM web_requests
    WHERE access_code = 404 AND page IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, page)::INT AS rank,
       page, requests, distinct_hosts,
       requests / sum(requests) OVER (PARTITION BY hour_start) AS hour_share
FROM counted
QUALIFY rank <= 10
