-- uses: latest_changes
SELECT order_id, min(created_date_utc)::DATE AS created_date_utc_min, count(*) AS live_lines,
    count(tracking_number) AS tracking_number_count,
    count(*) FILTER (lower(external_fulfillment_status) LIKE '%fail%') AS failed_lines
FROM latest_changes
WHERE lower(delivery_status) <> 'canceled'
GROUP BY order_id
