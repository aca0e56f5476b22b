-- uses: named_samples
WITH reports AS (
    SELECT hostname,
           floor(epoch(if(abs(date_diff('second', event_time, received_at)) <= 86400,
                          event_time, received_at)) / 10)::BIGINT AS slot,
           count(*) AS copies
    FROM named_samples
    GROUP BY ALL
), slots AS (
    SELECT hostname, unnest(generate_series(min(slot), max(slot))) AS slot FROM reports GROUP BY 1
)
SELECT hostname, date_trunc('hour', make_timestamp(slot * 10000000)) AS hour_start,
       count(*) AS due,
       count(copies) AS reported,
       count(*) FILTER (copies > 1) AS repeated,
       reported / due AS completeness
FROM slots LEFT JOIN reports USING (hostname, slot)
GROUP BY 1, 2
