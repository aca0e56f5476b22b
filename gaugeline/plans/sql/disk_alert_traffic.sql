-- uses: window_means, web_requests
SELECT hostname, window_start, avg_dsk_total_writ, count(ts) AS requests,
       count(*) FILTER (access_code BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT host) FILTER (access_code BETWEEN 500 AND 599) AS affected_hosts
FROM window_means
LEFT JOIN web_requests ON web_server = hostname AND ts >= window_start AND ts < window_end
WHERE hostname IS NOT NULL AND avg_dsk_total_writ > 1000000
GROUP BY ALL
