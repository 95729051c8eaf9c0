WITH commands AS ${order_commands},
replayed AS ${replayed_commands},
journal AS (
    SELECT 'stored' AS kind, order_id, date_paid AS booked, paid_amount FROM bills
    UNION ALL
    SELECT 'new', order_id, date_paid, paid_amount FROM ${bills_from_change_log}
    UNION ALL
    SELECT 'attempt', order_id, ts, NULL FROM replayed WHERE outcome IN ('blocked', 'issued_audited')
)
SELECT CAST(booked AS DATE) AS report_day, o.waiter,
       count(*) FILTER (kind = 'stored') AS stored_bills,
       count(*) FILTER (kind = 'new') AS new_bills,
       count(*) FILTER (kind = 'attempt') AS audited_attempts,
       sum(paid_amount) AS revenue
FROM journal
LEFT JOIN ${final_orders} o USING (order_id)
GROUP BY ALL
