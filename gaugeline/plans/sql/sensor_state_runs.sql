-- uses: sensor_readings
WITH marked AS (
    SELECT *, main IS DISTINCT FROM lag(main)
                  OVER (PARTITION BY device ORDER BY event_time, line_id) AS opens
    FROM (SELECT DISTINCT * FROM sensor_readings WHERE event_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY device ORDER BY event_time, line_id) AS run_no
    FROM marked
)
SELECT device, run_no, main, min(event_time) AS started_at,
       lead(min(event_time)) OVER (PARTITION BY device ORDER BY run_no) AS ended_at,
       count(*) AS readings
FROM numbered
GROUP BY device, run_no, main
