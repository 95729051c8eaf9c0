SELECT order_id, order_date, waiter, full_name FROM guest_orders JOIN ${employee_sheet} ON employee_id = waiter
