SELECT message_id,
       record ->> '$.hostname' AS hostname,
       record ->> '$.window_start' AS window_start,
       record ->> '$.window_end' AS window_end,
       record ->> '$.avg_cpu_usage_total' AS avg_cpu_usage_total,
       record ->> '$.avg_dsk_total_writ' AS avg_dsk_total_writ,
       record ->> '$.avg_dsk_total_read' AS avg_dsk_total_read,
       record ->> '$.avg_mem_usage_used' AS avg_mem_usage_used,
       CASE WHEN window_start SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(window_start, '%Y-%m-%d %H:%M:%S') END AS starts_at,
       CASE WHEN window_end SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(window_end, '%Y-%m-%d %H:%M:%S') END AS ends_at
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS record
      FROM alert_messages)
