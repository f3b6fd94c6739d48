-- uses: comparison_alerts
SELECT * EXCLUDE (detector) FROM comparison_alerts WHERE detector = 'failed'
