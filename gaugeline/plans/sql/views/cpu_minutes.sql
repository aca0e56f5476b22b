-- uses: named_samples
SELECT hostname, minute_start, avg(cpu_usage_total) AS minute_mean
FROM named_samples
WHERE cpu_usage_total IS NOT NULL
GROUP BY ALL
