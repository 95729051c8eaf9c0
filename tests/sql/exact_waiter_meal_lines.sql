-- The true counts behind approx_heavy_waiter_meals.
SELECT waiter, meal_id, count(*) AS line_count FROM orders_details JOIN guest_orders USING (order_id) GROUP BY ALL
