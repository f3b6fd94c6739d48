-- uses: live_lines
SELECT country, count(*) AS header_count, count(DISTINCT id) AS order_count,
    coalesce(country NOT IN ('us', 'united states', 'united states of america'), false) AS flagged,
    coalesce(
        regexp_replace(country, '[^a-z]', '', 'g') IN ('us', 'usa', 'unitedstates', 'unitedstatesofamerica'), false
    ) AS looks_domestic
FROM (SELECT id, lower(shipping_country) AS country FROM order_headers WHERE id IN (SELECT order_id FROM live_lines))
GROUP BY country
