-- Every stored order with its gross and net at current prices.
SELECT o.*, d.discount_sum AS rate, l.gross, l.order_id IS NOT NULL AS has_lines,
       CAST(l.gross * (1 - d.discount_sum) AS DECIMAL(38, 6)) AS net
FROM guest_orders o
LEFT JOIN discounts d ON d.discount_id = o.discount
LEFT JOIN (
    SELECT order_id, sum(CAST(meal_cost AS DECIMAL(28, 2)) * qty) AS gross
    FROM orders_details JOIN meals USING (meal_id)
    GROUP BY order_id
) l ON l.order_id = o.order_id
