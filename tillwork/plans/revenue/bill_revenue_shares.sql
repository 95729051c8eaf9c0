SELECT bill_id, paid_amount, waiter,
       if(waiter IS NULL, NULL, sum(paid_amount) OVER (PARTITION BY waiter)) AS waiter_revenue,
       if(date_paid IS NULL, NULL, sum(paid_amount) OVER (PARTITION BY CAST(date_paid AS DATE))) AS day_revenue,
       sum(paid_amount) OVER () AS total_revenue,
       CAST(paid_amount AS DOUBLE) / nullif(waiter_revenue, 0) AS waiter_share
FROM bills LEFT JOIN guest_orders USING (order_id)
