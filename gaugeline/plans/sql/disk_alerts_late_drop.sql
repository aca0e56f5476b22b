-- uses: timely_window_means
SELECT * FROM timely_window_means WHERE avg_dsk_total_writ > 1000000
