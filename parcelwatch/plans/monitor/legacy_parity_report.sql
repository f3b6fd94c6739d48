-- uses: monitor_run, monitor_run_legacy
SELECT detector, order_id, count(*) FILTER (legacy) AS legacy_rows, count(*) FILTER (NOT legacy) AS standard_rows
FROM (
    SELECT detector, order_id, true AS legacy FROM monitor_run_legacy
    UNION ALL
    SELECT detector, order_id, false FROM monitor_run
)
GROUP BY ALL
HAVING legacy_rows <> standard_rows
