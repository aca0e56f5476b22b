-- uses: web_requests
WITH polls AS (
    SELECT poll_no,
           max(max(ts)) OVER (ORDER BY poll_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
               - INTERVAL 2 MINUTE AS watermark
    FROM web_requests
    GROUP BY poll_no
)
SELECT host, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end,
       access_path, access_agent, count(*) AS count
FROM web_requests JOIN polls USING (poll_no)
WHERE access_code = 404 AND coalesce(window_end > watermark, true)
GROUP BY ALL
HAVING count(*) > 2
