-- uses: alert_text
WITH numbers AS (
    SELECT hostname, starts_at, ends_at, message_id,
           TRY_CAST(regexp_extract(COLUMNS('^avg_'),
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
    FROM alert_text
    WHERE starts_at IS NOT NULL
)
SELECT hostname, starts_at AS window_start, ends_at AS window_end, message_id,
       count(*) OVER same_alert AS versions,
       nullif(nullif(COLUMNS('^avg_'), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM numbers
WINDOW same_alert AS (PARTITION BY hostname, starts_at)
QUALIFY message_id = max(message_id) OVER same_alert
