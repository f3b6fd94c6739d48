-- uses: live_lines, order_facts
SELECT * FROM (
    SELECT order_id,
        CASE WHEN tracking_number_count_existing IS NULL THEN 'new'
             WHEN tracking_number_count > tracking_number_count_existing THEN 'more'
             WHEN tracking_number_count < tracking_number_count_existing THEN 'fewer'
             WHEN length(tracking_number_list_existing) < 249 AND EXISTS (
                 SELECT 1 FROM live_lines l
                 WHERE l.order_id = o.order_id AND NOT contains(o.tracking_number_list_existing, l.tracking_number)
             ) THEN 'swapped' END AS change_kind,
        tracking_number_count, tracking_number_count_existing
    FROM order_facts o
    UNION
    SELECT order_id, 'vanished', NULL, tracking_number_count FROM order_baseline ANTI JOIN live_lines USING (order_id)
)
WHERE order_id IS NOT NULL AND change_kind IS NOT NULL
