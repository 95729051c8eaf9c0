SELECT (SELECT min(bill_id) FROM bills b WHERE b.order_id = o.order_id) AS bill_id,
       order_id, full_name AS waiter_name, discount_name, meal_name, qty
FROM guest_orders o
JOIN orders_details USING (order_id)
JOIN meals USING (meal_id)
JOIN discounts ON discount_id = o.discount
JOIN ${staff_names} ON employee_id = o.waiter
WHERE order_id IN (SELECT order_id FROM bills)
