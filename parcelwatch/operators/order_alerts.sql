-- The orders that each line-based detector flags on Wednesday 2024-02-14.
-- uses: order_facts
SELECT 'more_packages' AS detector, * FROM order_facts
WHERE tracking_number_count_existing BETWEEN 1 AND tracking_number_count - 1 AND created_date_utc_min >= '2024-01-15'
UNION ALL
SELECT 'unshipped', * FROM order_facts
WHERE tracking_number_count = 0 AND created_date_utc_min BETWEEN '2024-01-15' AND '2024-02-12'
UNION ALL
SELECT 'failed', * FROM order_facts WHERE has_failure AND created_date_utc_min >= '2024-02-12'
UNION ALL
SELECT 'newly_failed', * FROM order_facts WHERE has_failure AND NOT had_failure AND created_date_utc_min >= '2024-02-12'
UNION ALL
SELECT 'in_house', * FROM order_facts WHERE has_in_house
