-- uses: metric_samples
WITH polls AS (
    SELECT poll_no,
           max(max(event_time)) OVER (ORDER BY poll_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
               - INTERVAL 3 MINUTE AS watermark
    FROM metric_samples
    GROUP BY poll_no
)
SELECT *,
       minute_start - to_minutes(back) AS window_start,
       window_start + INTERVAL 2 MINUTE AS window_end,
       coalesce(window_end > watermark, true) AS in_time
FROM metric_samples JOIN polls USING (poll_no), range(2) AS offsets(back)
