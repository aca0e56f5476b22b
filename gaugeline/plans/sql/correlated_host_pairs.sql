-- uses: cpu_minutes
SELECT a.hostname AS host_a, b.hostname AS host_b, count(*) AS shared_minutes,
       corr(a.minute_mean, b.minute_mean) AS correlation
FROM cpu_minutes AS a
JOIN cpu_minutes AS b ON a.minute_start = b.minute_start AND a.hostname < b.hostname
GROUP BY host_a, host_b
HAVING shared_minutes >= 15 AND correlation >= 0.5
   AND min(a.minute_mean) < max(a.minute_mean) AND min(b.minute_mean) < max(b.minute_mean)
