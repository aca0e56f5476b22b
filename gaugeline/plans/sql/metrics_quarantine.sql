-- uses: metric_text
WITH fields AS (
    SELECT message_id, field, list_position([
        'cpu_usage_usr', 'cpu_usage_sys', 'cpu_usage_idl', 'cpu_usage_wai', 'cpu_usage_hiq',
        'cpu_usage_siq', 'mem_usage_used', 'mem_usage_buff', 'mem_usage_free', 'mem_usage_cach',
        'dsk_total_writ', 'dsk_total_read', 'paging_usage_in', 'paging_usage_out',
        'net_total_recv', 'net_total_send', 'system_usage_int', 'system_usage_csw'
    ], field) AS place,
           TRY_CAST(regexp_extract(text, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS FLOAT)
               AS value,
           CASE WHEN text IS NULL THEN 1
                WHEN value IS NULL OR NOT isfinite(value) THEN 2
                WHEN value < 0 OR (starts_with(field, 'cpu_') AND value > 100) THEN 3 END AS fault
    FROM metric_text
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS('^(cpu|mem|dsk|paging|net|system)_')))
), first_faults AS (
    SELECT message_id, min(fault) AS fault, first(field ORDER BY fault, place) AS field
    FROM fields
    WHERE fault IS NOT NULL
    GROUP BY message_id
), checked AS (
    SELECT *, CASE WHEN record IS NULL THEN 'malformed'
                   WHEN coalesce(hostname, '') = '' THEN 'no_hostname'
                   WHEN event_time IS NULL THEN 'bad_time' END AS in_record
    FROM metric_text LEFT JOIN first_faults USING (message_id)
)
SELECT message_id, sender,
       coalesce(in_record, ['missing_measure', 'bad_number', 'out_of_range'][fault]) AS reason,
       CASE WHEN in_record IS NULL THEN field END AS field,
       payload
FROM checked
WHERE reason IS NOT NULL
