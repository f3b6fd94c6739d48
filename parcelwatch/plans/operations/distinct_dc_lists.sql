-- uses: rollup_orders
SELECT dc_list, count(*) AS order_count FROM rollup_orders GROUP BY dc_list ORDER BY dc_list
