WITH daily AS (
    SELECT waiter, CAST(date_paid AS DATE) AS bill_day, sum(paid_amount) AS revenue
    FROM bills JOIN guest_orders USING (order_id)
    WHERE paid_amount IS NOT NULL AND date_paid IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (e.bill_day > d.bill_day - 7) AS week_revenue, sum(e.revenue) AS running_revenue,
       max(e.bill_day) FILTER (e.bill_day < d.bill_day) AS previous_day
FROM daily d JOIN daily e ON e.waiter = d.waiter AND e.bill_day <= d.bill_day
GROUP BY ALL
