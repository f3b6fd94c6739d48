WITH shown AS (
    SELECT order_id, updated_date_utc,
        CASE WHEN lower(delivery_status) <> 'canceled' AND regexp_matches(tracking_number, '[1-9]')
            THEN upper(trim(tracking_number, ' ')) END AS number,
        rank() OVER (
            PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
        ) = 1 AS is_latest
    FROM fulfillment_changes
), packages AS (
    SELECT order_id, number AS tracking_number, min(updated_date_utc) AS labeled_at
    FROM shown WHERE number IS NOT NULL GROUP BY order_id, number HAVING bool_or(is_latest)
), exports AS (
    SELECT id, export_id, exported_at, shipping_address_line1,
        list_transform(
            [shipping_address_line1, shipping_address_line2, shipping_city, shipping_state_or_province,
                shipping_postal_code, shipping_country],
            lambda part: lower(trim(coalesce(part, ''), ' '))
        ) AS address,
        row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC) AS age
    FROM order_exports
), labels AS (
    SELECT * FROM packages JOIN exports ON id = order_id AND exported_at <= labeled_at
    QUALIFY age = min(age) OVER (PARTITION BY order_id, tracking_number)
)
SELECT order_id, tracking_number, labeled_at, l.export_id AS old_export_id, e.export_id AS new_export_id,
    l.shipping_address_line1 AS old_address_line1, e.shipping_address_line1 AS new_address_line1
FROM labels l JOIN exports e ON e.id = order_id AND e.age = 1 AND e.address <> l.address
