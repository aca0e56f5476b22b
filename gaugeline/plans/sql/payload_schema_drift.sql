WITH RECURSIVE logs AS (
    SELECT 'metric_messages' AS source, message_id, received_at, payload,
           'hostname|@timestamp|dstat(\.(total_cpu_usage(\.(usr|sys|idl|wai|hiq|siq))?'
           || '|memory_usage(\.(used|buff|free|cach))?|dsk/total(\.(writ|read))?'
           || '|paging(\.(in|out))?|net/total(\.(recv|send))?|system(\.(int|csw))?))?' AS known
    FROM metric_messages
    UNION ALL
    SELECT 'access_messages', message_id, received_at, payload,
           'host|user|method|path|code|size|referer|agent|timestamp'
    FROM access_messages
    UNION ALL
    SELECT 'alert_messages', message_id, received_at, payload,
           'hostname|window_(start|end)|key'
           || '|avg_(cpu_usage_total|dsk_total_writ|dsk_total_read|mem_usage_used)'
    FROM alert_messages
), fields AS (
    SELECT source, message_id, NULL::VARCHAR AS field_path, TRY_CAST(payload AS JSON) AS content
    FROM logs
    UNION ALL
    SELECT source, message_id, concat_ws('.', field_path, unnest(json_keys(content))),
           unnest(json_extract(content, '$.*'))
    FROM fields
    WHERE json_type(content) = 'OBJECT'
)
SELECT source, field_path,
       CASE coalesce(json_type(content), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT message_id) AS messages,
       make_timestamp(epoch_us(min(received_at))) AS first_seen,
       make_timestamp(epoch_us(max(received_at))) AS last_seen,
       regexp_full_match(field_path, any_value(known)) AS declared
FROM fields JOIN logs USING (source, message_id)
WHERE field_path IS NOT NULL
GROUP BY 1, 2, 3
