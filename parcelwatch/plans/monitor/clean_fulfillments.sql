-- uses: labeled_lines
SELECT * FROM labeled_lines WHERE lower(delivery_status) <> 'canceled'
