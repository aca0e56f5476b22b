-- uses: window_means
SELECT hostname, window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end,
       COLUMNS('^avg_'), concat_ws('_', hostname, window_start) AS key
FROM window_means
WHERE avg_dsk_total_writ > 1000000
