SELECT waiter, CAST(date_trunc('month', date_paid) AS DATE) AS month_start,
       count(*) AS bill_count, sum(paid_amount) AS revenue, max(date_paid) AS last_paid
FROM bills JOIN guest_orders USING (order_id)
WHERE date_paid IS NOT NULL
GROUP BY ALL
