-- uses: order_alerts, rollup_orders, whole_lists
SELECT a.detector,
    r.* REPLACE (
        regexp_replace(left(regexp_replace(w.tracking_number_list, ',{1,4}', ',', 'g'), 250), '^,', '')
        AS tracking_number_list
    ),
    COLUMNS('_existing$')
FROM order_alerts a
JOIN rollup_orders r ON r.order_id IS NOT DISTINCT FROM a.order_id
JOIN whole_lists w ON w.order_id IS NOT DISTINCT FROM a.order_id
WHERE a.detector IN ('more_packages', 'unshipped', 'newly_failed')
