WITH feed AS (
    SELECT * EXCLUDE (received_at)
    FROM fulfillment_changes
    WHERE received_at <= '2024-02-14 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
    ) = 1
), stored AS (
    SELECT order_id, fulfillment_seq, count(*) AS copies
    FROM fulfillments
    WHERE order_id IS NOT NULL AND fulfillment_seq IS NOT NULL
    GROUP BY ALL
), agreeing AS (
    SELECT * EXCLUDE (change_id) FROM feed INTERSECT SELECT * FROM fulfillments
)
SELECT order_id, fulfillment_seq,
    CASE WHEN copies IS NULL THEN 'feed_only' WHEN change_id IS NULL THEN 'snapshot_only' ELSE 'differs' END AS finding,
    coalesce(copies, 0) AS snapshot_rows,
    change_id
FROM (SELECT * FROM feed FULL JOIN stored USING (order_id, fulfillment_seq))
ANTI JOIN agreeing USING (order_id, fulfillment_seq)
