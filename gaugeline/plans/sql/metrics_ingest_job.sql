-- uses: stamped_metrics
SELECT * FROM stamped_metrics
