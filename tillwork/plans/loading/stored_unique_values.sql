-- Every stored value of a unique column, as text.
SELECT 'menu_level1' AS table_name, 'menu_l1_name' AS column_name, menu_l1_name AS content FROM menu_level1
UNION ALL SELECT 'meals', 'meal_name', meal_name FROM meals
UNION ALL SELECT 'discounts', 'discount_name', discount_name FROM discounts
UNION ALL SELECT 'bills', 'order_id', CAST(order_id AS VARCHAR) FROM bills
