-- uses: rollup_orders
SELECT DISTINCT 0::BIGINT AS baseline_version, * FROM order_baseline
UNION ALL
SELECT 1, order_id, tracking_number_count, tracking_number_list, external_fulfillment_status_list FROM rollup_orders
