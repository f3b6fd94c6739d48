-- uses: latest_changes
WITH incoming AS (
    SELECT * EXCLUDE (change_id, received_at, dc) FROM latest_changes
)
SELECT f.*, 'kept' AS action
FROM fulfillments f
ANTI JOIN incoming c ON c.order_id = f.order_id AND c.fulfillment_seq = f.fulfillment_seq
    AND c.updated_date_utc > coalesce(f.updated_date_utc, '-infinity')
UNION ALL
SELECT c.*, 'updated'
FROM fulfillments f
JOIN incoming c ON c.order_id = f.order_id AND c.fulfillment_seq = f.fulfillment_seq
    AND c.updated_date_utc > coalesce(f.updated_date_utc, '-infinity')
UNION ALL
SELECT c.*, 'inserted' FROM incoming c ANTI JOIN fulfillments USING (order_id, fulfillment_seq)
