SELECT order_id, CAST(o.order_date AS DATE) AS order_day, o.waiter, l.meal_id, l.qty, l.gross, l.discount, l.net,
       sum(l.gross) OVER whole_order AS order_gross, sum(l.net) OVER whole_order AS order_net
FROM ${line_amounts} l
JOIN guest_orders o USING (order_id)
WHERE o.discount IN (SELECT discount_id FROM discounts)
WINDOW whole_order AS (PARTITION BY order_id)
