-- uses: order_alerts, live_lines
SELECT order_id, tracking_number_count, tracking_number_count_existing,
    count(*) FILTER (NOT is_real) AS placeholder_lines,
    count(*) FILTER (is_real) - count(DISTINCT number) FILTER (is_real) AS repeat_lines,
    count(DISTINCT number) FILTER (is_real) AS package_count,
    package_count <= tracking_number_count_existing AS doubtful
FROM order_alerts
JOIN (
    SELECT order_id, upper(trim(tracking_number, ' ')) AS number, regexp_matches(tracking_number, '[1-9]') AS is_real
    FROM live_lines
) USING (order_id)
WHERE detector = 'more_packages'
GROUP BY order_id, tracking_number_count, tracking_number_count_existing
