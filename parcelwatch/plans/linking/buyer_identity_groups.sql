-- uses: buyer_emails
WITH RECURSIVE ties AS (
    SELECT id AS a, id AS b FROM order_headers WHERE id IS NOT NULL
    UNION
    SELECT order_id, min(order_id) OVER (PARTITION BY email) FROM buyer_emails
    UNION
    SELECT id, min(id) OVER (PARTITION BY phone)
    FROM (SELECT id, regexp_replace(billing_daytime_phone, '[^0-9]', '', 'g') AS phone FROM order_headers)
    WHERE id IS NOT NULL AND length(phone) >= 7 AND replace(phone, phone[1], '') <> ''
), edges AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached AS (
    SELECT a AS order_id, a AS origin FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = order_id WHERE b > origin
)
SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY order_id
