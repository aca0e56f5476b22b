-- uses: keyed_metrics
SELECT key, * EXCLUDE (key),
       if(key IN (SELECT row_key FROM stored_metrics), 'replaced', 'inserted') AS action
FROM keyed_metrics
UNION ALL
SELECT *, 'kept' FROM stored_metrics WHERE row_key NOT IN (SELECT key FROM keyed_metrics)
