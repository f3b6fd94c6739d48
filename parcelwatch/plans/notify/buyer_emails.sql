-- The different usable emails of each order.
SELECT DISTINCT id AS order_id, lower(trim(buyer_email_address, ' ')) AS email
FROM order_headers
WHERE id IS NOT NULL AND buyer_email_address LIKE '%@%'
