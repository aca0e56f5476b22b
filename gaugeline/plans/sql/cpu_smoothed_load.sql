-- uses: cpu_minutes
SELECT hostname, minute_start, minute_mean, sum(weight * earlier_mean) / sum(weight) AS smoothed
FROM (SELECT own.*, earlier.minute_mean AS earlier_mean,
             pow(0.5, date_diff('minute', earlier.minute_start, own.minute_start) / 5) AS weight
      FROM cpu_minutes AS own
      JOIN cpu_minutes AS earlier
        ON earlier.hostname = own.hostname AND earlier.minute_start <= own.minute_start)
GROUP BY ALL
