-- uses: labeled_changes
WITH stays AS (
    SELECT *, lower(external_fulfillment_status) AS status
    FROM labeled_changes
    WHERE updated_date_utc IS NOT NULL
    QUALIFY [status] IS DISTINCT FROM
        lag([status]) OVER (PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc, change_id)
), moves AS (
    SELECT status AS from_status, lead(status) OVER in_time AS to_status,
        (epoch_us(lead(updated_date_utc) OVER in_time) - epoch_us(updated_date_utc)) / 3600e6 AS hours
    FROM stays
    WINDOW in_time AS (PARTITION BY order_id, fulfillment_seq ORDER BY updated_date_utc, change_id)
)
SELECT from_status, to_status, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY from_status, to_status
