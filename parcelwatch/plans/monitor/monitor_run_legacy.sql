-- uses: rollup_orders, clean_orders
WITH compared AS (
    SELECT r.*,
        b.tracking_number_count AS saved_count,
        h.flag_description AS order_tags,
        left(h.checkout_status, 25) AS checkout_status,
        left(h.shipping_address_line1, 250) AS shipping_address_line1,
        left(h.shipping_postal_code, 15) AS shipping_postal_code,
        left(h.shipping_country, 50) AS shipping_country,
        DATE '2024-02-14' - r.created_date_utc_min AS age
    FROM rollup_orders r
    LEFT JOIN clean_orders h ON h.id = r.order_id
    LEFT JOIN order_baseline b ON b.order_id = r.order_id
), tested AS (
    SELECT *, unnest([
        if(saved_count BETWEEN 1 AND tracking_number_count - 1 AND age <= 30, 'more_packages', NULL),
        if(tracking_number_count = 0 AND age BETWEEN 2 AND 30, 'unshipped', NULL),
        if(lower(external_fulfillment_status_list) LIKE '%fail%' AND age <= 2, 'failed', NULL),
        if(lower(shipping_country) NOT IN ('us', 'united states', 'united states of america'), 'international', NULL),
        if(regexp_matches(lower(shipping_address_line1),
                          'po box|p\.o\. box|post office box|pst off box|p\.o box|usps box'), 'po_box', NULL),
        if(lower(dc_list) LIKE '%inhouse%', 'in_house', NULL)
    ]) AS detector
    FROM compared
)
SELECT detector, order_id, tracking_number_count, external_fulfillment_status_list, dc_list, order_tags,
    checkout_status, shipping_address_line1, shipping_postal_code
FROM tested
WHERE detector IS NOT NULL
