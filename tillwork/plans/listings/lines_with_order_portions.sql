SELECT *, CAST(sum(qty) OVER (PARTITION BY order_id) AS BIGINT) AS order_portions FROM orders_details
