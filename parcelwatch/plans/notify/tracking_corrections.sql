-- uses: latest_changes
WITH shown AS (
    SELECT order_id, fulfillment_seq, change_id, updated_date_utc, upper(trim(tracking_number, ' ')) AS number
    FROM fulfillment_changes
    WHERE lower(delivery_status) <> 'canceled' AND regexp_matches(tracking_number, '[1-9]')
), in_use AS (
    SELECT * FROM shown SEMI JOIN latest_changes USING (change_id)
)
SELECT order_id, s.number AS tracking_number, min(u.number) AS replacement, max(s.updated_date_utc) AS last_shown_at
FROM (SELECT * FROM shown ANTI JOIN in_use USING (order_id, number)) s
LEFT JOIN in_use u USING (order_id, fulfillment_seq)
GROUP BY ALL
