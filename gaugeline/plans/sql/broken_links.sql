-- uses: web_requests
SELECT from_page, page AS to_page, count(*) AS requests,
       count(*) FILTER (access_code = 404) AS not_found,
       count(DISTINCT host) FILTER (access_code = 404) AS distinct_hosts,
       min(ts) FILTER (access_code = 404) AS first_failed,
       max(ts) FILTER (access_code = 404) AS last_failed
FROM web_requests
WHERE from_page IS NOT NULL AND page IS NOT NULL
GROUP BY ALL
HAVING not_found > 0
