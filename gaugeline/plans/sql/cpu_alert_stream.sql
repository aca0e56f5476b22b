-- uses: window_means
SELECT * EXCLUDE (samples) FROM window_means WHERE avg_cpu_usage_total > 50
