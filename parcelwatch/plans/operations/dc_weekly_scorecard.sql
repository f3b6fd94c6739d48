-- uses: labeled_lines
SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY fail_rate DESC))::INTEGER AS fail_rank
FROM (
    SELECT dc, date_trunc('week', created_date_utc)::DATE AS week_start,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count,
        count(*) FILTER (lower(delivery_status) = 'canceled') AS canceled_lines,
        count(tracking_number) FILTER (lower(delivery_status) <> 'canceled') AS tracked_lines,
        count(*) FILTER (lower(external_fulfillment_status) LIKE '%fail%') AS failed_lines,
        failed_lines / line_count AS fail_rate
    FROM labeled_lines
    GROUP BY dc, week_start
)
