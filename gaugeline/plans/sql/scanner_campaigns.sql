-- uses: web_requests
WITH RECURSIVE scanners AS (
    SELECT host, count(DISTINCT page) FILTER (access_code = 404) AS missing_pages
    FROM web_requests
    WHERE host IS NOT NULL AND page IS NOT NULL
    GROUP BY host
    HAVING missing_pages >= 3 AND 5 * count(*) FILTER (access_code = 404) >= 4 * count(*)
), probes AS (
    SELECT DISTINCT host, page FROM web_requests JOIN scanners USING (host) WHERE access_code = 404
), linked AS (
    SELECT DISTINCT a.host, b.host AS other FROM probes AS a JOIN probes AS b USING (page)
), reached AS (
    SELECT host, host AS other FROM scanners
    UNION
    SELECT reached.host, linked.other FROM reached JOIN linked ON reached.other = linked.host
)
SELECT host, missing_pages, min(other) AS campaign, count(*) AS campaign_size
FROM scanners JOIN reached USING (host)
GROUP BY ALL
