-- uses: rollup_orders
SELECT 0::BIGINT AS baseline_version, * FROM rollup_orders
