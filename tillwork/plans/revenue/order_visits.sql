-- Each order from its date to its first bill, where that is not earlier.
SELECT order_id, order_date, min(date_paid) AS first_paid,
       (epoch_us(first_paid) - epoch_us(order_date)) // 1000000 AS wait
FROM guest_orders JOIN bills USING (order_id)
GROUP BY order_id, order_date
HAVING min(date_paid) >= order_date
