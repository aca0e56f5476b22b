-- uses: window_means, timely_window_means
SELECT hostname, window_start,
       CASE WHEN old_samples IS NULL THEN 'added'
            WHEN avg_dsk_total_writ > 1000000 THEN 'corrected'
            ELSE 'withdrawn' END AS action,
       samples, COLUMNS('^avg_'), old_samples, old_avg_dsk_total_writ
FROM window_means
LEFT JOIN (
    SELECT hostname, window_start, samples AS old_samples,
           avg_dsk_total_writ AS old_avg_dsk_total_writ
    FROM timely_window_means WHERE avg_dsk_total_writ > 1000000
) USING (hostname, window_start)
WHERE hostname != '' AND coalesce(samples != old_samples, avg_dsk_total_writ > 1000000)
