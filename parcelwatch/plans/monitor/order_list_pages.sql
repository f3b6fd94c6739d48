-- uses: clean_fulfillments
SELECT order_id, (slot - 1) // 100 + 1 AS page_no,
    count(*) OVER (PARTITION BY order_id) AS page_total,
    count(*) AS line_count,
    string_agg(coalesce(tracking_number, ''), ',' ORDER BY slot) AS tracking_number_list,
    string_agg(
        coalesce(COLUMNS('^(delivery_status|shipping_carrier|external_fulfillment_status|dc)$'), ''), ',' ORDER BY slot
    ) AS '\1_list'
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY created_date_utc NULLS FIRST, fulfillment_seq NULLS FIRST, tracking_number NULLS FIRST,
            delivery_status, shipping_carrier NULLS FIRST, external_fulfillment_status NULLS FIRST, dc NULLS FIRST
    ) AS slot
    FROM clean_fulfillments
)
GROUP BY order_id, page_no
