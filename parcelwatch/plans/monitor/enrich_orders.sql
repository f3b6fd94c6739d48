-- uses: rollup_orders, clean_orders
SELECT * EXCLUDE (id, flag_description) FROM rollup_orders LEFT JOIN clean_orders ON id = order_id
