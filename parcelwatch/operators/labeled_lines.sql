-- All shipment lines with the name of their distribution center.
SELECT f.*, d.dc
FROM fulfillments f
LEFT JOIN distribution_centers d ON d.distribution_center_id = trim(f.distribution_center_id, ' ')
