-- uses: whole_lists
SELECT * REPLACE (
    regexp_replace(left(tracking_number_list, 250), '^,', '') AS tracking_number_list,
    left(delivery_status_list, 100) AS delivery_status_list,
    left(shipping_carrier_list, 100) AS shipping_carrier_list,
    left(external_fulfillment_status_list, 100) AS external_fulfillment_status_list,
    left(dc_list, 250) AS dc_list
)
FROM whole_lists
