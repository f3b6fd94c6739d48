-- uses: order_states
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY as_of) AS n FROM monitor_runs WHERE isodow(as_of) <= 5
), flagged AS (
    SELECT order_id, run_id, n, n - row_number() OVER (PARTITION BY order_id ORDER BY n) AS episode
    FROM order_states JOIN runs USING (run_id)
    WHERE tracking_number_count = 0 AND age BETWEEN overdue_age AND 30
), episodes AS (
    SELECT order_id, arg_min(run_id, n) AS first_run_id, arg_max(run_id, n) AS last_run_id, count(*) AS run_count,
        max(n) AS last_n
    FROM flagged
    GROUP BY order_id, episode
)
SELECT e.* EXCLUDE (last_n),
    CASE WHEN next_run.run_id IS NULL THEN 'open'
         WHEN s.order_id IS NULL THEN 'canceled'
         WHEN s.tracking_number_count > 0 THEN 'shipped'
         ELSE 'out_of_window' END AS outcome
FROM episodes e
LEFT JOIN runs next_run ON next_run.n = e.last_n + 1
LEFT JOIN order_states s ON s.run_id = next_run.run_id AND s.order_id = e.order_id
