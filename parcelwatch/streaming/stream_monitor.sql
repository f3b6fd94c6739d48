-- uses: scheduled_alerts
SELECT * EXCLUDE (as_of) FROM scheduled_alerts WHERE detector <> 'failed'
