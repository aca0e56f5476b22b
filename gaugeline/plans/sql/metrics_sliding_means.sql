-- uses: window_means
SELECT * FROM window_means
