WITH known AS (
    SELECT *
    FROM (VALUES (DATE '2024-02-12', 4), (DATE '2024-02-13', 5), (DATE '2024-02-14', 2)) cycles (run_day, overdue_age)
    JOIN fulfillment_changes ON received_at <= run_day + INTERVAL 12 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY run_day, order_id, fulfillment_seq ORDER BY updated_date_utc DESC NULLS LAST, change_id DESC
    ) = 1
), states AS (
    SELECT run_day, overdue_age, order_id,
        min(created_date_utc)::DATE AS first_day,
        count(tracking_number) AS tracked,
        coalesce(bool_or(lower(external_fulfillment_status) LIKE '%fail%'), false) AS failed
    FROM known
    WHERE lower(delivery_status) <> 'canceled'
    GROUP BY ALL
), tested AS (
    SELECT s.run_day,
        unnest([
            if(p.tracked BETWEEN 1 AND s.tracked - 1 AND s.run_day - s.first_day <= 30, 'more_packages', NULL),
            if(s.tracked = 0 AND s.run_day - s.first_day BETWEEN s.overdue_age AND 30, 'unshipped', NULL),
            if(s.failed AND NOT p.failed AND s.run_day - s.first_day <= 2, 'newly_failed', NULL)
        ]) AS detector,
        s.order_id,
        s.first_day AS created_date_utc_min,
        s.tracked AS tracking_number_count,
        p.tracked AS tracking_number_count_existing
    FROM states s
    LEFT JOIN states p ON p.order_id = s.order_id AND p.run_day = s.run_day - 1
)
SELECT * FROM tested WHERE detector IS NOT NULL
