-- uses: enrich_orders
WITH staged AS (
    SELECT 'clean_lines' AS name, order_id FROM clean_fulfillments
    UNION ALL SELECT 'rollup', order_id FROM rollup_orders
    UNION ALL SELECT 'clean_orders', id FROM clean_orders
    UNION ALL SELECT 'enriched', order_id FROM enrich_orders
    UNION ALL SELECT 'baseline', order_id FROM order_baseline
)
SELECT stage,
    count(name) AS row_count,
    count(DISTINCT [order_id]) FILTER (name IS NOT NULL) AS distinct_orders,
    count(name) - count(order_id) AS null_id_rows,
    row_count = distinct_orders AS one_row_per_order
FROM (SELECT unnest(['clean_lines', 'rollup', 'clean_orders', 'enriched', 'baseline']) AS stage)
LEFT JOIN staged ON name = stage
GROUP BY stage
