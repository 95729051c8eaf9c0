-- The distinct known dishes that each stored order has with a positive quantity.
SELECT DISTINCT order_id, order_date, meal_id
FROM orders_details JOIN guest_orders USING (order_id) JOIN meals USING (meal_id)
WHERE qty > 0
