-- uses: live_lines, order_facts
SELECT order_id, created_date_utc_min, count(*) AS failed_lines, max(updated_date_utc) AS latest_failure
FROM live_lines JOIN order_facts USING (order_id)
WHERE lower(external_fulfillment_status) LIKE '%fail%' AND updated_date_utc >= '2024-02-12'
    AND (created_date_utc_min IS NULL OR created_date_utc_min < '2024-02-12')
GROUP BY ALL
