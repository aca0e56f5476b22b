-- uses: window_updates
SELECT strftime(window_start, '%Y%m') AS month, nullif(hostname, '') AS hostname,
       window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end,
       COLUMNS('^avg_'), window_start::VARCHAR AS ts
FROM window_updates
WHERE avg_dsk_total_writ > 1000000
