WITH moments AS (
    SELECT *, [delivery_status, tracking_number, shipping_carrier, external_fulfillment_status] AS state
    FROM fulfillment_changes
    WHERE updated_date_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, fulfillment_seq, updated_date_utc ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc)
)
SELECT order_id, fulfillment_seq,
    row_number() OVER in_time AS version_no,
    updated_date_utc AS valid_from,
    lead(updated_date_utc) OVER in_time AS valid_to,
    delivery_status, tracking_number, shipping_carrier, external_fulfillment_status
FROM openings
WINDOW in_time AS (PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc)
