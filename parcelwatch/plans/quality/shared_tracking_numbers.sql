-- uses: live_lines, buyer_emails
SELECT number AS tracking_number, count(DISTINCT order_id) AS order_count, count(DISTINCT line_no) AS line_count,
    min(order_id) AS first_order_id, count(DISTINCT email) AS buyer_count
FROM (SELECT order_id, upper(trim(tracking_number, ' ')) AS number, row_number() OVER () AS line_no FROM live_lines)
LEFT JOIN buyer_emails USING (order_id)
WHERE order_id IS NOT NULL AND number <> ''
GROUP BY number
HAVING order_count >= 2
