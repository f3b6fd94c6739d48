-- The first run in a new location.
SELECT *,
    CASE WHEN received_at >= '2024-01-22' OR row_number() OVER (
        PARTITION BY order_id, fulfillment_seq, received_at < '2024-01-22'
        ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
    ) = 1 THEN 'feed' ELSE 'archive' END AS stored_in
FROM (SELECT DISTINCT * FROM fulfillment_changes)
