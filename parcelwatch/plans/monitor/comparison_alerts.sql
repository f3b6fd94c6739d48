-- The comparison rows on which each of the seven detectors fires.
-- uses: compare_to_baseline, order_alerts
SELECT a.detector, c.* FROM compare_to_baseline c JOIN order_alerts a ON a.order_id IS NOT DISTINCT FROM c.order_id
UNION ALL
SELECT 'international', * FROM compare_to_baseline
WHERE lower(shipping_country) NOT IN ('us', 'united states', 'united states of america')
UNION ALL
SELECT 'po_box', * FROM compare_to_baseline
WHERE regexp_matches(lower(shipping_address_line1), 'po box|p\.o\. box|post office box|pst off box|p\.o box|usps box')
