-- uses: live_lines
SELECT *
FROM (SELECT order_id, count(*) AS tracked_lines FROM live_lines WHERE tracking_number IS NOT NULL GROUP BY order_id)
JOIN (
    SELECT order_id, count(*) AS overdue_lines, min(created_date_utc) AS oldest_overdue
    FROM live_lines
    WHERE tracking_number IS NULL AND created_date_utc::DATE BETWEEN '2024-01-15' AND '2024-02-12'
    GROUP BY order_id
) USING (order_id)
