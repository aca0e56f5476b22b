SELECT *,
       record ->> '$.timestamp' AS time,
       CASE WHEN time SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(time, '%Y/%m/%d %H:%M:%S') END AS ts,
       record ->> '$.host' AS host,
       record ->> '$.user' AS access_user,
       record ->> '$.method' AS access_method,
       record ->> '$.path' AS access_path,
       TRY_CAST(regexp_extract(record ->> '$.code', '^ *[+-]?\d+ *$') AS INT) AS access_code,
       TRY_CAST(regexp_extract(record ->> '$.size', '^ *[+-]?\d+ *$') AS BIGINT) AS access_size,
       record ->> '$.referer' AS access_referer,
       record ->> '$.agent' AS access_agent
FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
             CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS record
      FROM access_messages)
