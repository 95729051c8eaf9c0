-- The true counts behind approx_orders_per_meal.
SELECT meal_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count
FROM orders_details JOIN guest_orders USING (order_id)
WHERE qty > 0 AND order_date IS NOT NULL
GROUP BY meal_id, ROLLUP (month_start)
