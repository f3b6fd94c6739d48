SELECT rank() OVER (ORDER BY updated_date_utc DESC NULLS LAST) AS recency_rank, *
FROM fulfillments
ORDER BY recency_rank
