-- The rows of a relation named commands, each with its outcome and the order just before it.
WITH placed AS (
    SELECT c.*, o.order_id IS NOT NULL AS stored,
           o.waiter AS stored_waiter, o.order_date AS stored_date,
           o.discount AS stored_discount, o.status AS stored_status,
           c.op = 'bill'
           AND row_number() OVER (PARTITION BY c.order_id, c.op ORDER BY c.seq) = 1
           AND NOT EXISTS (SELECT 1 FROM bills b WHERE b.order_id = c.order_id) AS issues
    FROM commands c
    LEFT JOIN guest_orders o ON o.order_id = c.order_id
), locked AS (
    SELECT *,
           coalesce(stored_status = 'billed', false) OR coalesce(
               bool_or(issues OR (op = 'update' AND valid AND sets_status AND status = 'billed')) OVER (
                   PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ), false) AS frozen
    FROM placed
), judged AS (
    SELECT *,
           CASE WHEN NOT stored THEN 'no_order'
                WHEN op = 'bill' THEN CASE WHEN NOT issues THEN 'duplicate'
                                           WHEN frozen THEN 'issued_audited' ELSE 'issued' END
                WHEN frozen THEN 'blocked'
                WHEN valid THEN 'applied'
                ELSE 'invalid' END AS outcome,
           outcome IN ('applied', 'issued') AS effective
    FROM locked
)
SELECT *,
       coalesce(last_value(if(effective AND sets_waiter, [waiter], NULL) IGNORE NULLS) OVER earlier,
                [stored_waiter])[1] AS old_waiter,
       coalesce(last_value(if(effective AND sets_date, [order_date], NULL) IGNORE NULLS) OVER earlier,
                [stored_date])[1] AS old_date,
       coalesce(last_value(if(effective AND sets_discount, [discount], NULL) IGNORE NULLS) OVER earlier,
                [stored_discount])[1] AS old_discount,
       coalesce(last_value(if(effective AND sets_status, [status], NULL) IGNORE NULLS) OVER earlier,
                [stored_status])[1] AS old_status,
       if(sets_waiter, waiter, old_waiter) AS new_waiter,
       if(sets_date, order_date, old_date) AS new_date,
       if(sets_discount, discount, old_discount) AS new_discount,
       if(sets_status, status, old_status) AS new_status
FROM judged
WINDOW earlier AS (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
