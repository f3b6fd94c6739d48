-- uses: live_lines
SELECT header_status, line_state, count(*) AS header_count,
    coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_value,
    count(*) / sum(count(*)) OVER (PARTITION BY header_status) AS share
FROM (
    SELECT lower(shipping_status) AS header_status, total_price,
        CASE WHEN live IS NULL THEN 'no_lines'
             WHEN tracked = 0 THEN 'untracked'
             WHEN tracked = live THEN 'tracked'
             ELSE 'partly_tracked' END AS line_state
    FROM order_headers
    LEFT JOIN (SELECT order_id, count(*) AS live, count(tracking_number) AS tracked FROM live_lines GROUP BY order_id)
        ON order_id = id
)
GROUP BY header_status, line_state
