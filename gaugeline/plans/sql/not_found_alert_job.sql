-- uses: not_found_alerts
SELECT host, window_start::VARCHAR AS window_start,
       (window_start + INTERVAL 1 MINUTE)::VARCHAR AS window_end,
       '404' AS access_code, access_path, access_agent, count::VARCHAR AS count,
       concat_ws('_', host, window_start) AS key
FROM not_found_alerts
