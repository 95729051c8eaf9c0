SELECT seq, order_id, outcome,
       if(outcome = 'deleted', (SELECT count(*) FROM orders_details l WHERE l.order_id = j.order_id), 0)
           AS lines_removed
FROM (
    SELECT seq, order_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM guest_orders o WHERE o.order_id = c.order_id) THEN 'no_order'
                WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = c.order_id) THEN 'refused'
                WHEN row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 THEN 'deleted'
                ELSE 'no_order' END AS outcome
    FROM (SELECT DISTINCT seq, order_id FROM order_changes WHERE op = 'delete') c
) j
