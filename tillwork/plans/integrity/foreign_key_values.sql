-- Every value of every foreign key column.
SELECT 'employees' AS child_table, 'job_title' AS child_column, 'positions' AS table_name, job_title AS key_value
FROM employees
UNION ALL SELECT 'time_sheet', 'employee_id', 'employees', employee_id FROM time_sheet
UNION ALL SELECT 'guest_orders', 'waiter', 'employees', waiter FROM guest_orders
UNION ALL SELECT 'guest_orders', 'discount', 'discounts', discount FROM guest_orders
UNION ALL SELECT 'menu_level2', 'menu_l1', 'menu_level1', menu_l1 FROM menu_level2
UNION ALL SELECT 'menu_level2', 'meal', 'meals', meal FROM menu_level2
UNION ALL SELECT 'orders_details', 'meal_id', 'meals', meal_id FROM orders_details
UNION ALL SELECT 'orders_details', 'order_id', 'guest_orders', order_id FROM orders_details
UNION ALL SELECT 'bills', 'order_id', 'guest_orders', order_id FROM bills
