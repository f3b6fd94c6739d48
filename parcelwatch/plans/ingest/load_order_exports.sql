WITH typed AS (
    SELECT export_id, exported_at, id, public_notes, private_notes, special_instructions, flag_description, order_tags,
        left(COLUMNS(['payment_credit_card_last4']), 5),
        left(COLUMNS(['flag_id']), 10),
        left(COLUMNS('_postal_code$'), 15),
        left(COLUMNS('_status$'), 25),
        left(COLUMNS(['promotion_code']), 30),
        left(COLUMNS('^site_|^requested_|^payment_method$|_phone$|_state_or_province|_country$'), 50),
        left(COLUMNS('_rollup$|_transaction_id$|_city$'), 100),
        left(COLUMNS('^buyer_|_company_name$'), 150),
        left(COLUMNS('_address_line'), 250),
        -- The third decimal alone decides the rounding.
        list_transform([COLUMNS('(.*_price|.*_amount)$')], lambda amount: CASE
            WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN coalesce(
                try_cast(regexp_replace(amount, '(\....).*', '\1') AS DECIMAL(30, 2)),
                if(starts_with(amount, '-'), -99999999.99, 99999999.99)
            ).least(99999999.99).greatest(-99999999.99)::DECIMAL(10, 2)
        END)[1] AS '\1',
        list_transform([COLUMNS('(.*_date_utc)$')], lambda moment: CASE
            WHEN moment >= '0001' AND length(moment) = 19
                AND strftime(try_cast(moment AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = moment
            THEN try_cast(moment AS TIMESTAMP)
        END)[1] AS '\1'
    FROM order_exports
)
-- The first branch has no rows; it only sets the column order.
SELECT NULL::BIGINT AS export_id, NULL::TIMESTAMP AS exported_at, * FROM order_headers WHERE false
UNION ALL BY NAME
SELECT * FROM typed
