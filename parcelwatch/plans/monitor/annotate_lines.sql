-- uses: clean_fulfillments, summarize_tracked
SELECT l.*, coalesce(tracking_number_count, 0) AS tracking_number_count, coalesce(COLUMNS('(.*_list)$'), '') AS '\1'
FROM clean_fulfillments l
LEFT JOIN summarize_tracked s ON s.order_id = l.order_id
