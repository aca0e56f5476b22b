-- uses: named_samples
WITH lengths AS (
    SELECT unnest([1, 2, 5, 10]) AS window_minutes
), thresholds AS (
    SELECT unnest([250000, 500000, 1000000, 2000000, 5000000, 10000000])::BIGINT AS threshold
), means AS (
    SELECT window_minutes, hostname, minute_start - to_minutes(back) AS window_start,
           avg(dsk_total_writ) AS mean
    FROM named_samples, lengths, range(10) AS offsets(back)
    WHERE back < window_minutes
    GROUP BY ALL
), fired AS (
    SELECT *, lag(window_start) OVER (PARTITION BY window_minutes, threshold, hostname
                                      ORDER BY window_start) AS previous_start
    FROM means JOIN thresholds ON mean > threshold
)
SELECT window_minutes, threshold, count(hostname) AS alerts, count(DISTINCT hostname) AS hosts,
       count(hostname) FILTER (previous_start IS DISTINCT FROM window_start - INTERVAL 1 MINUTE)
           AS episodes
FROM (FROM lengths, thresholds) LEFT JOIN fired USING (window_minutes, threshold)
GROUP BY ALL
