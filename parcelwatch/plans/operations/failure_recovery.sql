WITH lines AS (
    SELECT order_id, fulfillment_seq,
        min(updated_date_utc) FILTER (lower(external_fulfillment_status) LIKE '%fail%') AS failed_at,
        min(updated_date_utc) FILTER (tracking_number IS NOT NULL AND lower(delivery_status) <> 'canceled')
            AS shipped_at
    FROM fulfillment_changes
    GROUP BY ALL
), recoveries AS (
    SELECT f.*, min(s.shipped_at) AS recovered_at
    FROM lines f
    LEFT JOIN lines s ON s.order_id = f.order_id AND s.shipped_at > f.failed_at
    WHERE f.failed_at IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, fulfillment_seq, failed_at, recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS recovery_seconds,
    CASE WHEN recovered_at IS NOT NULL THEN coalesce(shipped_at = recovered_at, false) END AS same_line
FROM recoveries
