WITH merged AS (
    SELECT o.*,
           coalesce(max_by([c.waiter], seq) FILTER (list_contains(set_cols, 'waiter')), [o.waiter])[1] AS w,
           coalesce(max_by([c.order_date], seq) FILTER (list_contains(set_cols, 'order_date')), [o.order_date])[1] AS t,
           coalesce(max_by([c.discount], seq) FILTER (list_contains(set_cols, 'discount')), [o.discount])[1] AS d,
           coalesce(max_by([c.status], seq) FILTER (list_contains(set_cols, 'status')), [o.status])[1] AS s
    FROM guest_orders o
    LEFT JOIN order_changes c ON c.order_id = o.order_id AND c.op = 'update'
    GROUP BY o.order_id, o.waiter, o.order_date, o.discount, o.status
)
SELECT order_id, w AS waiter, t AS order_date, d AS discount, s AS status,
       w IS DISTINCT FROM m.waiter OR t IS DISTINCT FROM m.order_date
       OR d IS DISTINCT FROM m.discount OR s IS DISTINCT FROM m.status AS changed
FROM merged m
