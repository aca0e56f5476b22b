-- uses: metric_text
SELECT strftime(event_time, '%Y%m') AS month, nullif(hostname, '') AS hostname, time,
       COLUMNS('^(cpu|mem|dsk|paging|net|system)_'), event_time::VARCHAR AS ts
FROM metric_text
