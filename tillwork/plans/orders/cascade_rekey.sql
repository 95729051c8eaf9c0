WITH screened AS (
    SELECT c.*,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN row_number() OVER (PARTITION BY c.order_id ORDER BY seq) > 1 THEN 'repeated'
                WHEN o.status = 'billed' THEN 'blocked'
                WHEN new_order_id IS NULL THEN 'null_key'
                WHEN new_order_id = c.order_id THEN 'unchanged'
                WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = c.order_id) THEN 'refused'
                WHEN new_order_id IN (SELECT order_id FROM guest_orders) THEN 'taken' END AS obstacle
    FROM (SELECT DISTINCT seq, order_id, new_order_id FROM order_changes WHERE op = 'rekey') c
    LEFT JOIN guest_orders o ON o.order_id = c.order_id
), judged AS (
    SELECT *,
           coalesce(obstacle, if(row_number() OVER (PARTITION BY new_order_id, obstacle ORDER BY seq) = 1,
                                 'moved', 'taken')) AS outcome
    FROM screened
)
SELECT seq, order_id, new_order_id, outcome,
       if(outcome = 'moved', (SELECT count(*) FROM orders_details l WHERE l.order_id = j.order_id), 0) AS lines_moved
FROM judged j
