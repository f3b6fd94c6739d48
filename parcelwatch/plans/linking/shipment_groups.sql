-- uses: live_lines
WITH RECURSIVE ties AS (
    SELECT DISTINCT order_id AS a, min(order_id) OVER (PARTITION BY upper(trim(tracking_number, ' '))) AS b
    FROM live_lines
    WHERE order_id IS NOT NULL AND regexp_matches(tracking_number, '[1-9]')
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
