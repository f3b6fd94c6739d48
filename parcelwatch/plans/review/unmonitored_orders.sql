SELECT * FROM (
    SELECT order_id,
        CASE WHEN header_rows IS NULL THEN if(has_live, 'no_header', NULL)
             WHEN has_live THEN NULL
             WHEN line_rows IS NULL THEN 'no_lines'
             WHEN has_null THEN 'null_status'
             ELSE 'all_canceled' END AS reason,
        coalesce(header_rows, 0) AS header_rows,
        coalesce(line_rows, 0) AS line_rows
    FROM (SELECT id AS order_id, count(*) AS header_rows FROM order_headers GROUP BY id)
    FULL JOIN (
        SELECT order_id, count(*) AS line_rows, bool_or(lower(delivery_status) <> 'canceled') AS has_live,
            bool_or(delivery_status IS NULL) AS has_null
        FROM fulfillments
        GROUP BY order_id
    ) USING (order_id)
)
WHERE order_id IS NOT NULL AND reason IS NOT NULL
