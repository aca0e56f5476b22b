-- uses: metric_text
SELECT hostname, time, COLUMNS('^(cpu|mem|dsk|paging|net|system)_'), key
FROM metric_text
QUALIFY message_id = max(message_id) OVER (PARTITION BY key)
