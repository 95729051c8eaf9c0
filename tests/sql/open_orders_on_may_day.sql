SELECT order_id, order_date, TIMESTAMP '2024-05-01' AS as_of,
       CAST(floor((epoch_us(as_of) - epoch_us(order_date)) / 1e6) AS BIGINT) AS seconds_open
FROM guest_orders
WHERE status = 'open'
