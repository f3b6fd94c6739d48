-- uses: live_lines
SELECT order_id, number AS tracking_number,
    row_number() OVER (PARTITION BY order_id ORDER BY min(created_date_utc) NULLS LAST, number) AS package_no,
    count(*) OVER (PARTITION BY order_id) AS package_total,
    count(*) AS line_count,
    min(created_date_utc) AS first_created
FROM (SELECT order_id, created_date_utc, upper(trim(tracking_number, ' ')) AS number FROM live_lines)
WHERE order_id IS NOT NULL AND number <> ''
GROUP BY order_id, number
