-- uses: metric_samples
SELECT * FROM metric_samples WHERE hostname IS NOT NULL
