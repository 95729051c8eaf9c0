SELECT meal_id, meal_name,
       CASE WHEN listed THEN 'never_ordered' WHEN order_count > 0 THEN 'ordered_off_menu' ELSE 'unused' END AS gap,
       order_count, last_ordered
FROM (
    SELECT meal_id, meal_name, meal_id IN (SELECT meal_id FROM ${dish_placements}) AS listed,
           count(DISTINCT order_id) AS order_count, max(order_date) AS last_ordered
    FROM meals
    LEFT JOIN (SELECT * FROM orders_details JOIN guest_orders USING (order_id) WHERE qty > 0) USING (meal_id)
    GROUP BY meal_id, meal_name
)
WHERE NOT listed OR order_count = 0
