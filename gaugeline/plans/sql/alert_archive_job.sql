-- uses: alert_text
SELECT strftime(starts_at, '%Y%m') AS month, nullif(hostname, '') AS hostname,
       window_start, window_end, COLUMNS('^avg_'), starts_at::VARCHAR AS ts
FROM alert_text
