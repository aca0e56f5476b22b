-- uses: measure_values
SELECT grain, date_trunc(grain, minute_start)::TIMESTAMP AS period_start, hostname, measure,
       count(*) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM measure_values, unnest(['hour', 'day', 'month']) AS grains(grain)
GROUP BY grain, period_start, measure, ROLLUP (hostname)
