-- Each edit of an order that is stored as billed, once.
SELECT DISTINCT c.*, o.waiter AS stored_waiter, o.discount AS stored_discount
FROM order_changes c JOIN guest_orders o ON o.order_id = c.order_id
WHERE c.op = 'update' AND o.status = 'billed'
