-- Every change that announces a package. The outbox holds one of these per order and tracking number.
SELECT DISTINCT order_id, upper(trim(tracking_number, ' ')) AS tracking_number, change_id, shipping_carrier
FROM fulfillment_changes
WHERE lower(delivery_status) <> 'canceled' AND regexp_matches(tracking_number, '[1-9]')
