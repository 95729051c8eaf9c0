-- The columns of segment_orders that do not depend on its model.
SELECT order_id, CAST(sum(qty) AS BIGINT) AS portions, sum(l.gross) AS gross,
       CAST(hour(order_date) AS INTEGER) AS order_hour
FROM ${line_amounts} l JOIN guest_orders USING (order_id)
WHERE qty > 0 AND order_date IS NOT NULL
GROUP BY order_id, order_date
HAVING sum(l.gross) > 0
