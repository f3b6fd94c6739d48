-- uses: labeled_changes
SELECT report_day, dc, count(*) AS open_lines
FROM (
    SELECT report_day, dc, tracking_number, delivery_status
    FROM (SELECT DISTINCT updated_date_utc::DATE AS report_day FROM fulfillment_changes)
    JOIN labeled_changes ON updated_date_utc::DATE <= report_day
    QUALIFY row_number() OVER (
        PARTITION BY report_day, order_id, fulfillment_seq ORDER BY updated_date_utc DESC, change_id DESC
    ) = 1
)
WHERE tracking_number IS NULL AND lower(delivery_status) <> 'canceled'
GROUP BY ALL
