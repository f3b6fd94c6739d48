SELECT id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM order_headers GROUP BY ALL)
GROUP BY id
HAVING row_count >= 2
ORDER BY id DESC NULLS LAST
