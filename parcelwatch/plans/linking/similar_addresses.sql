-- Measures every pair within a postal code, so it suits only a sample.
WITH addresses AS (
    SELECT upper(trim(shipping_postal_code, ' ')) AS postal_code,
        trim(regexp_replace(lower(shipping_address_line1), '[^\p{L}\p{Nd}]+', ' ', 'g'), ' ') AS address,
        count(DISTINCT id) AS orders
    FROM order_headers
    WHERE id IS NOT NULL
    GROUP BY ALL
), sets AS (
    SELECT *, list_distinct([substring(address, i, 3) FOR i IN range(1, length(address) - 1)]) AS grams
    FROM addresses
    WHERE postal_code <> '' AND length(address) >= 3
)
SELECT a.postal_code, a.address AS address_a, b.address AS address_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity,
    a.orders AS orders_a, b.orders AS orders_b
FROM sets a JOIN sets b ON a.postal_code = b.postal_code AND a.address < b.address
WHERE similarity >= 0.7
