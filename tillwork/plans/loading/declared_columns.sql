-- Every column of the stored tables with its type, its role in the constraints and its parent table.
SELECT * FROM (VALUES
    ('positions', 'title_id', 1, 'id', 'key', NULL),
    ('positions', 'title_name', 2, 'text', NULL, NULL),
    ('positions', 'title_salary', 3, 'price', NULL, NULL),
    ('positions', 'work_hours', 4, 'count', NULL, NULL),
    ('employees', 'employee_id', 1, 'id', 'key', NULL),
    ('employees', 'firstname', 2, 'text', NULL, NULL),
    ('employees', 'secondname', 3, 'text', NULL, NULL),
    ('employees', 'middlename', 4, 'text', NULL, NULL),
    ('employees', 'job_title', 5, 'id', NULL, 'positions'),
    ('time_sheet', 'employee_id', 1, 'id', NULL, 'employees'),
    ('time_sheet', 'time_start', 2, 'time', NULL, NULL),
    ('time_sheet', 'time_finish', 3, 'time', NULL, NULL),
    ('menu_level1', 'menu_l1_id', 1, 'id', 'key', NULL),
    ('menu_level1', 'menu_l1_name', 2, 'text', 'unique', NULL),
    ('meals', 'meal_id', 1, 'id', 'key', NULL),
    ('meals', 'meal_name', 2, 'text', 'unique', NULL),
    ('meals', 'meal_cost', 3, 'price', 'required', NULL),
    ('menu_level2', 'menu_l2_id', 1, 'id', 'key', NULL),
    ('menu_level2', 'menu_l1', 2, 'id', NULL, 'menu_level1'),
    ('menu_level2', 'meal', 3, 'id', NULL, 'meals'),
    ('menu_level2', 'menu_l2_name', 4, 'text', NULL, NULL),
    ('discounts', 'discount_id', 1, 'id', 'key', NULL),
    ('discounts', 'discount_sum', 2, 'rate', NULL, NULL),
    ('discounts', 'discount_name', 3, 'text', 'unique', NULL),
    ('guest_orders', 'order_id', 1, 'id', 'key', NULL),
    ('guest_orders', 'waiter', 2, 'id', 'required', 'employees'),
    ('guest_orders', 'order_date', 3, 'time', NULL, NULL),
    ('guest_orders', 'discount', 4, 'id', NULL, 'discounts'),
    ('guest_orders', 'status', 5, 'text', NULL, NULL),
    ('orders_details', 'order_id', 1, 'id', NULL, 'guest_orders'),
    ('orders_details', 'meal_id', 2, 'id', 'required', 'meals'),
    ('orders_details', 'qty', 3, 'count', NULL, NULL),
    ('bills', 'bill_id', 1, 'id', 'key', NULL),
    ('bills', 'order_id', 2, 'id', 'unique', 'guest_orders'),
    ('bills', 'paid_amount', 3, 'amount', NULL, NULL),
    ('bills', 'date_paid', 4, 'time', NULL, NULL)
) declared (table_name, column_name, ordinal, kind, role, parent_table)
