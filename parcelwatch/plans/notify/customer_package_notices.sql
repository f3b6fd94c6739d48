-- uses: order_alerts, live_lines, buyer_emails
SELECT a.order_id, e.email AS recipient, trim(l.tracking_number, ' ') AS tracking_number,
    min(l.shipping_carrier) AS shipping_carrier
FROM order_alerts a
JOIN live_lines l ON l.order_id = a.order_id
LEFT JOIN buyer_emails e ON e.order_id = a.order_id
WHERE a.detector = 'more_packages' AND NOT contains(a.tracking_number_list_existing, trim(l.tracking_number, ' '))
GROUP BY ALL
