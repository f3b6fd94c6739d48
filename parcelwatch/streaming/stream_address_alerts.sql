WITH exports AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC) = 1 AS is_latest
    FROM order_exports
    WHERE id IS NOT NULL
), fired AS (
    SELECT 'international' AS detector, * FROM exports
    WHERE lower(shipping_country) NOT IN ('us', 'united states', 'united states of america')
    UNION ALL
    SELECT 'po_box', * FROM exports
    WHERE regexp_matches(
        lower(shipping_address_line1), 'po box|p\.o\. box|post office box|pst off box|p\.o box|usps box'
    )
)
SELECT id AS order_id, detector, min(exported_at) AS first_exported_at, bool_or(is_latest) AS still_applies
FROM fired
GROUP BY ALL
