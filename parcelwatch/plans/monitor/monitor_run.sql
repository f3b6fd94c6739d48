-- uses: comparison_alerts
SELECT detector, order_id, created_date_utc_min, tracking_number_count, tracking_number_count_existing,
    buyer_email_address, shipping_address_line1, shipping_country
FROM comparison_alerts
WHERE detector <> 'newly_failed'
