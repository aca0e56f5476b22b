SELECT source_topic, message_id AS source_offset, target_topic,
       dense_rank() OVER (ORDER BY poll_no) AS batch_no,
       make_timestamp(epoch_us(received_at)) AS message_time, payload
FROM (
    SELECT *, 'tp-server-metrics' AS source_topic, 'server-metrics' AS target_topic
    FROM metric_messages
    UNION ALL
    SELECT *, 'tp-apache-access', 'httpd-access' FROM access_messages
)
