SELECT rank() OVER (ORDER BY id DESC NULLS LAST) AS id_rank, * FROM order_headers ORDER BY id_rank
