SELECT *,
       record ->> '$.hostname' AS hostname,
       record ->> '$."@timestamp"' AS time,
       record ->> '$.dstat.total_cpu_usage.usr' AS cpu_usage_usr,
       record ->> '$.dstat.total_cpu_usage.sys' AS cpu_usage_sys,
       record ->> '$.dstat.total_cpu_usage.idl' AS cpu_usage_idl,
       record ->> '$.dstat.total_cpu_usage.wai' AS cpu_usage_wai,
       record ->> '$.dstat.total_cpu_usage.hiq' AS cpu_usage_hiq,
       record ->> '$.dstat.total_cpu_usage.siq' AS cpu_usage_siq,
       record ->> '$.dstat.memory_usage.used' AS mem_usage_used,
       record ->> '$.dstat.memory_usage.buff' AS mem_usage_buff,
       record ->> '$.dstat.memory_usage.free' AS mem_usage_free,
       record ->> '$.dstat.memory_usage.cach' AS mem_usage_cach,
       record ->> '$.dstat."dsk/total".writ' AS dsk_total_writ,
       record ->> '$.dstat."dsk/total".read' AS dsk_total_read,
       record ->> '$.dstat.paging.in' AS paging_usage_in,
       record ->> '$.dstat.paging.out' AS paging_usage_out,
       record ->> '$.dstat."net/total".recv' AS net_total_recv,
       record ->> '$.dstat."net/total".send' AS net_total_send,
       record ->> '$.dstat.system.int' AS system_usage_int,
       record ->> '$.dstat.system.csw' AS system_usage_csw,
       concat_ws('_', hostname, time) AS key,
       CASE WHEN time SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(time, '%Y/%m/%d %H:%M:%S') END AS event_time
FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
             CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS record
      FROM metric_messages)
