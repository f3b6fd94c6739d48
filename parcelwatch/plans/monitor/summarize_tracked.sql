-- uses: live_lines
SELECT order_id,
    count(*) AS tracking_number_count,
    left(string_agg(tracking_number, ',' ORDER BY slot), 250) AS tracking_number_list,
    left(string_agg(delivery_status, ',' ORDER BY slot), 100) AS delivery_status_list,
    left(string_agg(shipping_carrier, ',' ORDER BY slot), 100) AS shipping_carrier_list
FROM (
    SELECT *, row_number() OVER (
        ORDER BY created_date_utc NULLS FIRST, fulfillment_seq NULLS FIRST, tracking_number, delivery_status,
            shipping_carrier NULLS FIRST
    ) AS slot
    FROM live_lines
    WHERE tracking_number IS NOT NULL
)
GROUP BY order_id
