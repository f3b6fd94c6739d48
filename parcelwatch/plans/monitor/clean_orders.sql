SELECT * REPLACE (
    coalesce(public_notes, '') AS public_notes,
    coalesce(private_notes, '') AS private_notes,
    coalesce(flag_description, '') AS flag_description,
    coalesce(order_tags, '') AS order_tags,
    coalesce(payment_method, '') AS payment_method,
    coalesce(payment_transaction_id, '') AS payment_transaction_id,
    coalesce(shipping_company_name, '') AS shipping_company_name,
    coalesce(billing_company_name, '') AS billing_company_name,
    coalesce(promotion_code, '') AS promotion_code
)
FROM order_headers
