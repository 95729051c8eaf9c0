WITH rated AS (
    SELECT waiter, discount_sum > 0 AS discounted, avg(CAST(discount_sum > 0 AS INTEGER)) OVER () AS p
    FROM guest_orders JOIN discounts ON discount_id = discount
    WHERE status = 'billed' AND discount_sum IS NOT NULL
)
SELECT waiter, count(*) AS order_count, count(*) FILTER (discounted) AS discounted_count,
       (discounted_count - order_count * p) / nullif(sqrt(order_count * p * (1 - p)), 0) AS z_score,
       coalesce(order_count >= 30 AND z_score > 3, false) AS flagged
FROM rated
GROUP BY waiter, p
