-- uses: live_lines
SELECT trim(distribution_center_id, ' ') AS code, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    min(created_date_utc) AS first_created, max(created_date_utc) AS last_created
FROM live_lines
WHERE code IS NULL OR code NOT IN (SELECT distribution_center_id FROM distribution_centers)
GROUP BY code
