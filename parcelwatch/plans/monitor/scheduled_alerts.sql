-- The orders that each dated detector flags in each scheduled run.
-- uses: order_states
SELECT * FROM (
    SELECT run_id, as_of,
        unnest([
            if(tracking_number_count_existing BETWEEN 1 AND tracking_number_count - 1 AND age <= 30,
               'more_packages', NULL),
            if(tracking_number_count = 0 AND age BETWEEN overdue_age AND 30, 'unshipped', NULL),
            if(has_failure AND age <= 2, 'failed', NULL),
            if(has_failure AND NOT had_failure AND age <= 2, 'newly_failed', NULL)
        ]) AS detector,
        order_id, created_date_utc_min, tracking_number_count, tracking_number_count_existing
    FROM order_states
)
WHERE detector IS NOT NULL
