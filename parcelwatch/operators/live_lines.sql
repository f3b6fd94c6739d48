-- The shipment lines that still count.
SELECT * FROM fulfillments WHERE lower(delivery_status) <> 'canceled'
