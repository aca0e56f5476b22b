SELECT line_id, web_server, line, part.host, part.user, part.method, nullif(part.path, '') AS path,
       part.code, part.size,
       CASE WHEN part.tail <> '' THEN part.referer END AS referer,
       CASE WHEN part.tail <> '' THEN part.agent END AS agent,
       part.time,
       make_timestamp(epoch_us(try_strptime(part.time, '%d/%b/%Y:%H:%M:%S %z'))) AS ts
FROM (
    SELECT *, regexp_extract(
        line,
        '(?s)^([^ ]+) [^ ]+ ([^ ]+) \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] '
        || '"((?:[^ "\\]|\\.)+)(?: ((?:[^ "\\]|\\.)+)(?: (?:[^ "\\]|\\.)+)?)?" (\d{3}) (\d+|-)'
        || '( "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?$',
        ['host', 'user', 'time', 'method', 'path', 'code', 'size', 'tail', 'referer', 'agent']
    ) AS part
    FROM access_lines
)
