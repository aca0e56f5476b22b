-- uses: web_requests
SELECT DISTINCT from_page, page AS to_page FROM web_requests WHERE from_page <> page
