-- uses: scheduled_alerts
SELECT * FROM scheduled_alerts WHERE detector <> 'newly_failed'
