-- The first run in a new location.
-- uses: monitor_run
SELECT DISTINCT detector, order_id, created_date_utc_min FROM monitor_run WHERE detector <> 'more_packages'
