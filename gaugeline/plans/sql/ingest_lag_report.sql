-- uses: feed_records
SELECT feed, machine, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       min(seconds) AS min_lag,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(seconds) AS max_lag,
       count(*) FILTER (seconds > if(feed = 'metrics', 180, 120)) AS over_limit
FROM (SELECT *, date_diff('second', event_time, date_trunc('second', received_at)) AS seconds
      FROM feed_records)
GROUP BY ALL
