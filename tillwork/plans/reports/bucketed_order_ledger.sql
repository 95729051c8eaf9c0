SELECT order_id, waiter, status, coalesce(line_count, 0) AS line_count, gross, net,
       coalesce(bill_count, 0) AS bill_count, paid_total,
       CAST(coalesce(net, 0) - coalesce(paid_total, 0) AS DECIMAL(38, 6)) AS balance
FROM ${order_prices}
LEFT JOIN (SELECT order_id, count(*) AS line_count FROM orders_details GROUP BY order_id) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS bill_count, sum(paid_amount) AS paid_total FROM bills GROUP BY order_id
) USING (order_id)
