-- uses: monitor_run
WITH flagged AS (
    SELECT detector, order_id, min(lower(site_name)) AS site, max(total_price) AS value
    FROM monitor_run LEFT JOIN order_headers ON id = order_id
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT 'detector_site' AS level, detector, site, order_id, value FROM flagged
    UNION SELECT 'detector', detector, NULL, order_id, value FROM flagged
    UNION SELECT 'site', NULL, site, order_id, value FROM flagged
    UNION SELECT 'all', NULL, NULL, order_id, value FROM flagged
)
SELECT level, detector, site, count(*) AS order_count, coalesce(sum(value), 0)::DECIMAL(20, 2) AS total_value
FROM levels
GROUP BY ALL
