-- Each order with a live line as each scheduled run saw it, beside its state at the run before.
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY as_of) AS run_no FROM monitor_runs
), known AS (
    SELECT * FROM runs JOIN fulfillment_changes ON received_at <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY run_no, order_id, fulfillment_seq ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
    ) = 1
), states AS (
    SELECT run_no, run_id, as_of, order_id,
        min(created_date_utc)::DATE AS created_date_utc_min,
        count(tracking_number) AS tracking_number_count,
        coalesce(bool_or(lower(external_fulfillment_status) LIKE '%fail%'), false) AS has_failure
    FROM known
    WHERE lower(delivery_status) <> 'canceled'
    GROUP BY ALL
)
SELECT s.*,
    s.as_of::DATE - s.created_date_utc_min AS age,
    [4, 5, 2, 2, 2][isodow(s.as_of)] AS overdue_age,
    p.tracking_number_count AS tracking_number_count_existing,
    p.has_failure AS had_failure
FROM states s
LEFT JOIN states p ON p.order_id = s.order_id AND p.run_no = s.run_no - 1
