-- Each line's latest change in the whole feed.
-- uses: labeled_changes
SELECT * FROM labeled_changes
QUALIFY row_number() OVER (
    PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
) = 1
