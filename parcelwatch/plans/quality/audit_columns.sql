WITH cells AS (
    SELECT 'fulfillments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fulfillments) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_headers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_exports', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_exports) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), widths (pattern, width) AS (
    VALUES ('_last4$', 5), ('^flag_id$', 10), ('_postal_code$', 15), ('^(checkout|payment|shipping)_status$', 25),
        ('^promotion_code$', 30),
        ('^site_|^requested_|_method$|_phone$|_state_or_province|_country$|_center_id$|^shipped_', 50),
        ('_rollup$|_transaction_id$|_city$|^delivery_|^external_|^shipping_(carrier|class)$', 100),
        ('^buyer_|_company_name$', 150), ('_address_line', 250), ('^tracking_number$', 255)
), declared AS (
    SELECT table_name, column_name, width
    FROM (
        SELECT 'fulfillments' AS table_name, column_name FROM (DESCRIBE fulfillments)
        UNION ALL SELECT 'order_headers', column_name FROM (DESCRIBE order_headers)
        UNION ALL SELECT 'order_exports', column_name FROM (DESCRIBE order_exports)
    )
    LEFT JOIN widths ON regexp_matches(column_name, pattern)
)
SELECT table_name, column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(text) AS null_count,
    count(*) FILTER (length(text) > width) AS too_long_count,
    count(text) FILTER (table_name = 'order_exports' AND CASE
        WHEN column_name LIKE '%date_utc' THEN text < '0001' OR length(text) <> 19
            OR strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM text
        WHEN regexp_matches(column_name, '_price$|_amount$') THEN NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
            OR regexp_matches(text, '^-?0*([1-9][0-9]{8}|99999999\.99[5-9])')
    END) AS uncastable_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
