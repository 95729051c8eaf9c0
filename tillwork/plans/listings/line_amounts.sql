SELECT order_id, meal_id, qty, gross, CAST(gross * rate AS DECIMAL(38, 6)) AS discount,
       CAST(gross - gross * rate AS DECIMAL(38, 6)) AS net
FROM (
    SELECT l.*, CAST(meal_cost AS DECIMAL(38, 2)) * qty AS gross, discount_sum AS rate
    FROM orders_details l
    JOIN meals USING (meal_id)
    JOIN guest_orders o USING (order_id)
    LEFT JOIN discounts ON discount_id = o.discount
)
