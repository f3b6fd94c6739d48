-- uses: order_facts
SELECT run_day, order_id, created_date_utc_min, (run_day - created_date_utc_min)::INTEGER AS age_days
FROM (SELECT *, DATE '2024-02-14' + unnest(range(7))::INTEGER AS run_day FROM order_facts)
WHERE tracking_number_count = 0 AND age_days BETWEEN [4, 5, 2, 2, 2][isodow(run_day)] AND 30
