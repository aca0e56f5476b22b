-- uses: metric_text, keyed_metrics, window_means
SELECT nullif(name, '') AS hostname,
       count(*) FILTER (sink = 'lake') AS lake_rows,
       count(*) FILTER (sink = 'keyed') AS keyed_rows,
       count(*) FILTER (sink = 'alert') AS alert_rows
FROM (SELECT hostname AS name, 'lake' AS sink FROM metric_text
      UNION ALL SELECT hostname, 'keyed' FROM keyed_metrics
      UNION ALL SELECT hostname, 'alert' FROM window_means WHERE avg_dsk_total_writ > 1000000)
GROUP BY ALL
