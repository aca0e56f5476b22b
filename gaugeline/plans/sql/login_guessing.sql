-- uses: web_requests
WITH attempts AS (
    SELECT message_id, host, page, ts, access_code = 401 AS refused,
           count(*) FILTER (access_code <> 401)
               OVER (PARTITION BY host, page ORDER BY ts, message_id
                     ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS successes_before
    FROM web_requests
    WHERE access_code = 401 OR access_code BETWEEN 200 AND 299
)
SELECT success.message_id, host, page, success.ts AS succeeded_at,
       count(*) AS refusals, min(refusal.ts) AS first_refused_at
FROM attempts AS success JOIN attempts AS refusal USING (host, page, successes_before)
WHERE NOT success.refused AND refusal.refused AND refusal.ts >= success.ts - INTERVAL 600 SECOND
GROUP BY ALL
HAVING refusals >= 5
