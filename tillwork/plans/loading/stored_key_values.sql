-- The key of every stored row that has one.
SELECT 'positions' AS table_name, title_id AS key_value FROM positions
UNION ALL SELECT 'employees', employee_id FROM employees
UNION ALL SELECT 'menu_level1', menu_l1_id FROM menu_level1
UNION ALL SELECT 'meals', meal_id FROM meals
UNION ALL SELECT 'menu_level2', menu_l2_id FROM menu_level2
UNION ALL SELECT 'discounts', discount_id FROM discounts
UNION ALL SELECT 'guest_orders', order_id FROM guest_orders
UNION ALL SELECT 'bills', bill_id FROM bills
