-- uses: metric_text
WITH versioned AS (
    SELECT key, message_id, to_json([hostname, time, *COLUMNS('^(cpu|mem|dsk|paging|net|system)_')])
               AS version
    FROM metric_text
)
SELECT key, count(*) AS messages, count(DISTINCT version) AS versions,
       max(message_id) AS winner_message_id, count(*) FILTER (version <> winner) AS overwritten
FROM (SELECT *, arg_max(version, message_id) OVER (PARTITION BY key) AS winner FROM versioned)
GROUP BY key
HAVING versions > 1
