SELECT order_id, waiter, (SELECT title_name FROM ${staff_terms} WHERE employee_id = waiter) AS title FROM guest_orders
