-- uses: metric_text
WITH offers AS (
    SELECT poll_no, key, max(message_id) AS offered,
           max(max(message_id)) OVER (
               PARTITION BY key ORDER BY poll_no DESC ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ) AS held
    FROM metric_text
    GROUP BY poll_no, key
)
SELECT offers.poll_no, offers.key,
       CASE WHEN held > offered THEN 'stale'
            WHEN held IS NOT NULL OR offers.key IN (SELECT row_key FROM stored_metrics)
            THEN 'replaced'
            ELSE 'inserted' END AS action,
       offered AS offered_message_id, message_id, hostname, time,
       COLUMNS('^(cpu|mem|dsk|paging|net|system)_')
FROM offers JOIN metric_text ON message_id = greatest(offered, held)
