-- The true counts behind the estimates of active orders.
WITH touched AS (
    SELECT dc, received_at::DATE AS received_day, order_id
    FROM fulfillment_changes c
    LEFT JOIN distribution_centers d ON d.distribution_center_id = trim(c.distribution_center_id, ' ')
)
SELECT d.*, count(DISTINCT t.order_id) AS orders_30_days
FROM (
    SELECT dc, received_day, count(*) AS row_count, count(DISTINCT order_id) AS orders_day FROM touched GROUP BY ALL
) d
JOIN touched t ON t.dc IS NOT DISTINCT FROM d.dc AND d.received_day - t.received_day BETWEEN 0 AND 29
GROUP BY ALL
