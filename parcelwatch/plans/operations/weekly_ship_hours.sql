-- All ship hours per center, carrier and week in ascending order: what the estimated quantiles are drawn from.
-- uses: ship_hours
SELECT dc, lower(shipping_carrier) AS carrier, date_trunc('week', created_date_utc)::DATE AS week_start,
    list(hours ORDER BY hours) AS hours
FROM ship_hours
GROUP BY ALL
