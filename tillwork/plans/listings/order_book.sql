SELECT order_id, waiter, order_date, discount, status FROM guest_orders
