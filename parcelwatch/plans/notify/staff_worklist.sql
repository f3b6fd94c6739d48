-- uses: monitor_run
SELECT order_id, created_date_utc_min,
    bool_or(detector = 'unshipped') AS unshipped,
    bool_or(detector = 'failed') AS failed,
    bool_or(detector = 'in_house') AS in_house,
    bool_or(detector = 'international') AS international,
    bool_or(detector = 'po_box') AS po_box,
    count(DISTINCT detector)::INTEGER AS alert_count
FROM monitor_run
WHERE detector <> 'more_packages'
GROUP BY ALL
