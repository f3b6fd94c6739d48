-- uses: ship_hours
SELECT dc, lower(shipping_class) AS shipping_class, count(*) AS line_count, avg(hours) AS mean_hours,
    avg((hours > 48)::INTEGER) AS late_share,
    quantile_cont(hours, 0.5) AS p50_hours,
    quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours
FROM ship_hours
GROUP BY ALL
