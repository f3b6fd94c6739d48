-- uses: labeled_changes
WITH updates AS (
    SELECT *, lag(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS previous_at
    FROM labeled_changes
    WHERE tracking_number IS NOT NULL AND lower(delivery_status) <> 'canceled'
), numbered AS (
    SELECT *,
        count(*) FILTER (received_at > previous_at + INTERVAL 4 HOUR) OVER (PARTITION BY order_id ORDER BY received_at)
        AS session_no
    FROM updates
)
SELECT order_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS change_count,
    count(DISTINCT fulfillment_seq) AS line_count
FROM numbered
GROUP BY order_id, session_no
