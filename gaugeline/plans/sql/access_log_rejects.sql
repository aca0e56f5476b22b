-- uses: log_fields
SELECT line_id, nullif(web_server, '') AS web_server, line FROM log_fields WHERE ts IS NULL
