-- uses: whole_lists, live_lines
SELECT w.order_id, line_count,
    length(tracking_number_list) AS tracking_number_length,
    length(dc_list) AS dc_length,
    length(delivery_status_list) AS delivery_status_length,
    length(shipping_carrier_list) AS shipping_carrier_length,
    length(external_fulfillment_status_list) AS external_fulfillment_status_length,
    lower(external_fulfillment_status_list) LIKE '%fail%'
        AND lower(left(external_fulfillment_status_list, 100)) NOT LIKE '%fail%' AS hides_failure,
    lower(dc_list) LIKE '%inhouse%' AND lower(left(dc_list, 250)) NOT LIKE '%inhouse%' AS hides_in_house
FROM whole_lists w
JOIN (SELECT order_id, count(*) AS line_count FROM live_lines GROUP BY order_id) l
    ON l.order_id IS NOT DISTINCT FROM w.order_id
WHERE greatest(tracking_number_length, dc_length) > 250
    OR greatest(delivery_status_length, shipping_carrier_length, external_fulfillment_status_length) > 100
