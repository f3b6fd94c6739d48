-- uses: order_facts
WITH grid AS (
    SELECT *, unnest([1, 2, 3, 5, 7]) AS warning_days FROM (SELECT unnest([7, 14, 30, 60, 90]) AS lookback_days)
)
SELECT lookback_days, warning_days,
    count(*) FILTER (tracking_number_count_existing BETWEEN 1 AND tracking_number_count - 1) AS more_packages,
    count(*) FILTER (tracking_number_count = 0 AND age >= warning_days) AS unshipped,
    count(*) FILTER (has_failure AND age <= warning_days) AS failed,
    count(*) FILTER (has_failure AND NOT had_failure AND age <= warning_days) AS newly_failed
FROM grid
LEFT JOIN (SELECT *, DATE '2024-02-14' - created_date_utc_min AS age FROM order_facts) ON age <= lookback_days
GROUP BY ALL
