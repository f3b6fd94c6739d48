-- Each order's summary with its lists in full, before any cut.
-- uses: clean_fulfillments
SELECT order_id,
    min(created_date_utc)::DATE AS created_date_utc_min,
    string_agg(coalesce(tracking_number, ''), ',' ORDER BY slot) AS tracking_number_list,
    count(tracking_number) AS tracking_number_count,
    string_agg(
        coalesce(COLUMNS('^(delivery_status|shipping_carrier|external_fulfillment_status|dc)$'), ''), ',' ORDER BY slot
    ) AS '\1_list'
FROM (
    SELECT *, row_number() OVER (
        ORDER BY created_date_utc NULLS FIRST, fulfillment_seq NULLS FIRST, tracking_number NULLS FIRST,
            delivery_status, shipping_carrier NULLS FIRST, external_fulfillment_status NULLS FIRST, dc NULLS FIRST
    ) AS slot
    FROM clean_fulfillments
)
GROUP BY order_id
