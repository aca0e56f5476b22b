-- uses: named_samples
WITH lake AS (
    SELECT hostname, event_time FROM named_samples WHERE hostname <> ''
), history AS (
    SELECT hostname,
           CASE WHEN sample_time SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(sample_time, '%Y/%m/%d %H:%M:%S') END AS event_time
    FROM stored_metrics
    WHERE hostname <> '' AND event_time IS NOT NULL
)
SELECT hostname, strftime(event_time, '%Y%m') AS month,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after,
       min(event_time) AS first_ts
FROM (SELECT *, false AS added FROM lake
      UNION ALL SELECT *, true FROM history ANTI JOIN lake USING (hostname, event_time))
GROUP BY ALL
