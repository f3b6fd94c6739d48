-- uses: latest_changes
SELECT * EXCLUDE (received_at, dc) FROM latest_changes
