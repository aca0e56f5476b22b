-- uses: not_found_alerts
SELECT concat_ws('_', host, window_start) AS key, host, window_start,
       count(*) OVER same_key AS alerts, sum(count) OVER same_key::BIGINT AS requests,
       access_path, access_agent, count
FROM not_found_alerts
WINDOW same_key AS (PARTITION BY host, window_start)
QUALIFY row_number() OVER (PARTITION BY host, window_start
                           ORDER BY count DESC, access_path NULLS LAST, access_agent NULLS LAST) = 1
