SELECT employee_id, full_name, count(*) AS bill_count, sum(paid_amount) AS revenue,
       rank() OVER (ORDER BY sum(paid_amount) DESC NULLS FIRST) AS sort_pos
FROM bills JOIN guest_orders USING (order_id) JOIN ${staff_names} ON employee_id = waiter
GROUP BY employee_id, full_name
