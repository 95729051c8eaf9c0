SELECT bill_day, order_id, o.order_date, e.full_name AS waiter_name, t.gross, t.discount, t.net, day_revenue
FROM (
    SELECT DISTINCT order_id, CAST(date_paid AS DATE) AS bill_day,
           sum(paid_amount) OVER (PARTITION BY CAST(date_paid AS DATE)) AS day_revenue
    FROM bills
    WHERE date_paid IS NOT NULL
)
JOIN guest_orders o USING (order_id)
JOIN ${order_totals} t USING (order_id)
JOIN ${employee_sheet} e ON e.employee_id = o.waiter
WHERE o.status = 'billed' AND o.discount IN (SELECT discount_id FROM discounts)
