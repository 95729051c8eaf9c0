SELECT table_name, column_name, row_count, null_count,
       CAST(if(column_name = 'paid_amount', (SELECT sum(paid_amount) FROM bills), NULL) AS DECIMAL(38, 6)) AS amount
FROM ${create_database}
WHERE table_name IN ('guest_orders', 'orders_details', 'bills')
