SELECT DISTINCT * FROM orders_details
