-- uses: enrich_orders, order_facts
SELECT e.*, COLUMNS('_existing$')
FROM enrich_orders e
JOIN order_facts f ON f.order_id IS NOT DISTINCT FROM e.order_id
