-- uses: feed_records
WITH ordered AS (
    SELECT feed, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS minute_end,
           max(event_time) OVER (PARTITION BY feed ORDER BY message_id
                                 ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS latest
    FROM feed_records
)
SELECT feed, limit_seconds, count(*) AS records,
       count(*) FILTER (minute_end <= latest - to_seconds(limit_seconds)) AS late_records,
       late_records / records AS late_share
FROM ordered, unnest([0, 30, 60, 120, 180, 300, 600, 1800, 3600]) AS limits(limit_seconds)
GROUP BY feed, limit_seconds
