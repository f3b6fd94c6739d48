SELECT order_id, tracking_number, count(*) AS row_count
FROM fulfillments
GROUP BY ALL
HAVING row_count >= 2
ORDER BY order_id DESC NULLS LAST
