-- Every order's true number of feed rows per week: what the noisy orders are estimated from.
SELECT *, (sum(order_rows) OVER (PARTITION BY week_start))::BIGINT AS week_rows
FROM (
    SELECT date_trunc('week', received_at)::DATE AS week_start, order_id, count(*) AS order_rows
    FROM fulfillment_changes
    GROUP BY ALL
)
