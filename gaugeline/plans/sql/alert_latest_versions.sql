-- uses: current_alerts
SELECT * FROM current_alerts
