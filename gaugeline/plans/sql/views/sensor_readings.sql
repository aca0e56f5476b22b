SELECT line_id, device, line, main,
       CASE WHEN date SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'
            THEN try_strptime(date, '%Y/%m/%d %H:%M:%S') END AS event_time
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN line END AS record,
             record ->> '$.main' AS main, record ->> '$.date' AS date
      FROM sensor_lines)
WHERE main <> ''
