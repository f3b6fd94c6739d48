-- uses: latest_changes
SELECT order_id,
    min(created_date_utc)::DATE AS created_date_utc_min,
    regexp_replace(left(string_agg(coalesce(tracking_number, ''), ',' ORDER BY slot), 250), '^,', '')
        AS tracking_number_list,
    count(tracking_number) AS tracking_number_count,
    left(string_agg(
        coalesce(COLUMNS('^(delivery_status|shipping_carrier|external_fulfillment_status)$'), ''), ',' ORDER BY slot
    ), 100) AS '\1_list',
    left(string_agg(coalesce(dc, ''), ',' ORDER BY slot), 250) AS dc_list,
    order_id IN (SELECT order_id FROM fulfillment_changes WHERE received_at > '2024-02-20 12:00:00') AS refreshed
FROM (
    SELECT *, row_number() OVER (ORDER BY created_date_utc NULLS FIRST, fulfillment_seq) AS slot
    FROM latest_changes
    WHERE lower(delivery_status) <> 'canceled'
)
GROUP BY order_id
