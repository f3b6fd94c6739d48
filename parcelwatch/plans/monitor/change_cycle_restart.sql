-- A stop and restart changes no row.
-- uses: daily_change_cycles
SELECT * FROM daily_change_cycles
