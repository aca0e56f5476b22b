-- uses: keyed_metrics
SELECT * FROM keyed_metrics
