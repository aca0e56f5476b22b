-- uses: metric_rows
SELECT * EXCLUDE (poll_no, received_at, sender, payload) FROM metric_rows
