SELECT o.order_id, o.status AS old_status, if(c.seq IS NULL, o.status, 'billed') AS status,
       CASE WHEN c.seq IS NULL THEN 'unchanged' WHEN o.status = 'billed' THEN 'audited' ELSE 'closed' END AS effect,
       c.actor AS closed_by, c.ts AS closed_at
FROM guest_orders o
LEFT JOIN (
    SELECT * FROM order_changes ANTI JOIN bills USING (order_id)
    WHERE op = 'bill'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
) c ON c.order_id = o.order_id
