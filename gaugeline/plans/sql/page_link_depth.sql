-- uses: web_requests, page_links
WITH RECURSIVE reached(page, depth) USING KEY (page) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN page_links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth, count(*) FILTER (access_code = 404) AS not_found
FROM web_requests LEFT JOIN reached USING (page)
WHERE page IS NOT NULL
GROUP BY ALL
