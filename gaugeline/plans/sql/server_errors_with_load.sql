-- uses: web_requests, named_samples
SELECT request.message_id, web_server, ts, access_code, count(hostname) AS samples,
       avg(cpu_usage_total) AS avg_cpu_usage_total,
       max(dsk_total_writ)::DOUBLE AS max_dsk_total_writ
FROM web_requests AS request
LEFT JOIN named_samples
  ON hostname = web_server AND event_time BETWEEN ts - INTERVAL 60 SECOND AND ts
WHERE access_code BETWEEN 500 AND 599
GROUP BY ALL
