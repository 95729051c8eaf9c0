WITH filled AS (
    SELECT 'positions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM positions
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'time_sheet' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM time_sheet
    UNION ALL BY NAME
    SELECT 'menu_level1' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM menu_level1
    UNION ALL BY NAME
    SELECT 'meals' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM meals
    UNION ALL BY NAME
    SELECT 'menu_level2' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM menu_level2
    UNION ALL BY NAME
    SELECT 'discounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM discounts
    UNION ALL BY NAME
    SELECT 'guest_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM guest_orders
    UNION ALL BY NAME
    SELECT 'orders_details' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM orders_details
    UNION ALL BY NAME
    SELECT 'bills' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bills
)
SELECT table_name, column_name, ordinal, row_count, row_count - filled_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count)
JOIN ${declared_columns} USING (table_name, column_name)
UNION ALL
SELECT 'frauds', *, 0, 0 FROM (VALUES ('fraud_id', 1), ('fraud_user', 2), ('date_action', 3), ('action_text', 4))
