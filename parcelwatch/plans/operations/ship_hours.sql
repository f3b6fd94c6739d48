-- The live lines that have a readable ship time, with their hours from creation to shipping.
-- uses: clean_fulfillments
SELECT *, (epoch_us(shipped_at) - epoch_us(created_date_utc)) / 3600e6 AS hours
FROM (SELECT *, try_cast(shipped_date_utc AS TIMESTAMP) AS shipped_at FROM clean_fulfillments)
WHERE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') = shipped_date_utc AND length(shipped_date_utc) = 19
    AND shipped_at >= created_date_utc
