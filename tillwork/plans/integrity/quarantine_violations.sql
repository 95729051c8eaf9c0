WITH staff AS (
    SELECT *, CASE WHEN job_title IS NOT NULL AND job_title NOT IN (SELECT title_id FROM positions)
                   THEN ['job_title', 'orphan'] END AS broken
    FROM employees
), menus AS (
    SELECT *, CASE WHEN count(menu_l1_name) OVER (PARTITION BY menu_l1_name ORDER BY menu_l1_id) > 1
                   THEN ['menu_l1_name', 'duplicate'] END AS broken
    FROM menu_level1
), dishes AS (
    SELECT *, CASE WHEN count(meal_name) OVER (PARTITION BY meal_name ORDER BY meal_id) > 1
                   THEN ['meal_name', 'duplicate'] END AS broken
    FROM meals
), cards AS (
    SELECT *, CASE WHEN count(discount_name) OVER (PARTITION BY discount_name ORDER BY discount_id) > 1
                   THEN ['discount_name', 'duplicate'] END AS broken
    FROM discounts
), taken AS (
    SELECT *, CASE WHEN waiter NOT IN (SELECT employee_id FROM staff WHERE broken IS NULL) THEN ['waiter', 'orphan']
                   WHEN discount IS NOT NULL AND discount NOT IN (SELECT discount_id FROM cards WHERE broken IS NULL)
                   THEN ['discount', 'orphan'] END AS broken
    FROM guest_orders
), kept_orders AS (
    SELECT order_id FROM taken WHERE broken IS NULL
), kept_dishes AS (
    SELECT meal_id FROM dishes WHERE broken IS NULL
)
SELECT table_name, broken[1] AS column_name, broken[2] AS violation, count(*) AS row_count
FROM (
    SELECT 'employees' AS table_name, broken FROM staff
    UNION ALL SELECT 'menu_level1', broken FROM menus
    UNION ALL SELECT 'meals', broken FROM dishes
    UNION ALL SELECT 'discounts', broken FROM cards
    UNION ALL SELECT 'guest_orders', broken FROM taken
    UNION ALL
    SELECT 'time_sheet', ['employee_id', 'orphan']
    FROM time_sheet
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff WHERE broken IS NULL)
    UNION ALL
    SELECT 'menu_level2',
           CASE WHEN menu_l1 IS NOT NULL AND menu_l1 NOT IN (SELECT menu_l1_id FROM menus WHERE broken IS NULL)
                THEN ['menu_l1', 'orphan']
                WHEN meal IS NOT NULL AND meal NOT IN (FROM kept_dishes) THEN ['meal', 'orphan'] END
    FROM menu_level2
    UNION ALL
    SELECT 'orders_details',
           CASE WHEN order_id IS NOT NULL AND order_id NOT IN (FROM kept_orders) THEN ['order_id', 'orphan']
                WHEN meal_id NOT IN (FROM kept_dishes) THEN ['meal_id', 'orphan'] END
    FROM orders_details
    UNION ALL
    SELECT 'bills',
           CASE WHEN order_id IS NOT NULL AND order_id NOT IN (FROM kept_orders) THEN ['order_id', 'orphan']
                WHEN count(order_id) OVER (PARTITION BY order_id ORDER BY bill_id) > 1
                THEN ['order_id', 'duplicate'] END
    FROM bills
)
WHERE broken IS NOT NULL
GROUP BY ALL
