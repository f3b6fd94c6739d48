WITH clock AS (
    SELECT max(moment) AS now
    FROM (SELECT exported_at AS moment FROM order_exports UNION ALL SELECT received_at FROM fulfillment_changes)
)
SELECT order_id, first_exported_at, first_tracked_at,
    CASE WHEN first_tracked_at <= first_exported_at + INTERVAL 48 HOUR THEN 'on_time'
         WHEN first_tracked_at IS NOT NULL THEN 'late'
         WHEN (SELECT now FROM clock) > first_exported_at + INTERVAL 48 HOUR THEN 'overdue'
         ELSE 'waiting' END AS status
FROM (SELECT id AS order_id, min(exported_at) AS first_exported_at FROM order_exports WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (
    SELECT order_id, min(received_at) AS first_tracked_at
    FROM fulfillment_changes
    WHERE tracking_number IS NOT NULL AND lower(delivery_status) <> 'canceled'
    GROUP BY order_id
) USING (order_id)
