-- uses: metric_text
WITH numbers AS (
    SELECT message_id, poll_no, received_at, sender, payload, hostname, event_time,
           TRY_CAST(regexp_extract(COLUMNS('^(cpu|mem|dsk|paging|net|system)_'),
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS FLOAT)
    FROM metric_text
), finite AS (
    SELECT message_id, poll_no, received_at, sender, payload, hostname, event_time,
           nullif(nullif(COLUMNS('^(cpu|mem|dsk|paging|net|system)_'), 'inf'::FLOAT), '-inf'::FLOAT)
    FROM numbers
)
SELECT *,
       cpu_usage_usr + cpu_usage_sys + cpu_usage_wai + cpu_usage_hiq + cpu_usage_siq
           AS cpu_usage_total
FROM finite
