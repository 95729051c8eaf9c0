-- The columns of score_tampering_risk that do not depend on its model.
SELECT order_id, EXISTS (SELECT 1 FROM order_changes c WHERE op = 'update' AND c.order_id = o.order_id) AS tampered
FROM guest_orders o
WHERE status = 'billed' AND order_date >= TIMESTAMP '2024-03-01'
