-- uses: web_requests
SELECT host, minute_start - to_minutes(back) AS window_start,
       minute_start + to_minutes(5 - back) AS window_end,
       count(*) AS requests,
       count(*) FILTER (access_code = 404) AS not_found,
       count(DISTINCT page) FILTER (access_code = 404) AS missing_pages
FROM web_requests, range(5) AS offsets(back)
WHERE host IS NOT NULL
GROUP BY ALL
HAVING missing_pages >= 5 AND 2 * not_found >= requests
