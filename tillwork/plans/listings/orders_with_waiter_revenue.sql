SELECT order_id, waiter,
       (SELECT sum(paid_amount) FROM bills JOIN guest_orders other USING (order_id) WHERE other.waiter = o.waiter)
           AS waiter_revenue
FROM guest_orders o
