-- Each change once, with the name of its distribution center.
SELECT DISTINCT c.*, d.dc
FROM fulfillment_changes c
LEFT JOIN distribution_centers d ON d.distribution_center_id = trim(c.distribution_center_id, ' ')
