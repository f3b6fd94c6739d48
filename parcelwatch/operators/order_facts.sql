-- Each order's first day, tracking count and flags over all its live lines, beside its baseline.
-- uses: clean_fulfillments
SELECT o.*,
    b.tracking_number_count AS tracking_number_count_existing,
    b.tracking_number_list AS tracking_number_list_existing,
    b.external_fulfillment_status_list AS external_fulfillment_status_list_existing,
    lower(b.external_fulfillment_status_list) LIKE '%fail%' AS had_failure
FROM (
    SELECT order_id,
        min(created_date_utc)::DATE AS created_date_utc_min,
        count(tracking_number) AS tracking_number_count,
        coalesce(bool_or(lower(external_fulfillment_status) LIKE '%fail%'), false) AS has_failure,
        coalesce(bool_or(lower(dc) LIKE '%inhouse%'), false) AS has_in_house
    FROM clean_fulfillments
    GROUP BY order_id
) o
LEFT JOIN (SELECT DISTINCT * FROM order_baseline) b ON b.order_id = o.order_id
