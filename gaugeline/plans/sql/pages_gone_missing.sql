-- uses: web_requests
SELECT page, last_ok, min(ts) AS missing_since, count(*) AS not_found,
       count(DISTINCT host) AS distinct_hosts
FROM web_requests
JOIN (SELECT page, max(ts) AS last_ok
      FROM web_requests
      WHERE access_code BETWEEN 200 AND 299
      GROUP BY page) USING (page)
WHERE access_code = 404 AND ts > last_ok
GROUP BY ALL
HAVING not_found > 2
