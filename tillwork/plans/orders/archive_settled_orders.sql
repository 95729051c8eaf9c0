WITH placed AS (
    SELECT o.order_id, o.waiter,
           CASE WHEN o.status = 'billed' AND bool_and(coalesce(b.date_paid < TIMESTAMP '2024-01-01', false))
                THEN CAST(date_trunc('month', max(b.date_paid)) AS DATE) END AS archive_month
    FROM guest_orders o
    LEFT JOIN bills b ON b.order_id = o.order_id
    GROUP BY o.order_id, o.waiter, o.status
),
entries AS (
    SELECT order_id, 'order' AS kind, NULL AS paid_amount FROM guest_orders
    UNION ALL SELECT order_id, 'line', NULL FROM orders_details
    UNION ALL SELECT order_id, 'bill', paid_amount FROM bills
)
SELECT archive_month, waiter,
       count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'line') AS line_count,
       count(*) FILTER (kind = 'bill') AS bill_count,
       sum(paid_amount) AS revenue
FROM entries
LEFT JOIN placed USING (order_id)
GROUP BY ALL
