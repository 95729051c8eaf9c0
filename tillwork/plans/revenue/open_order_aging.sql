SELECT waiter,
       CASE WHEN age IS NULL THEN 'undated' WHEN age > 30 THEN 'older' WHEN age > 7 THEN 'month'
            WHEN age > 0 THEN 'week' ELSE 'current' END AS age_band,
       count(*) AS order_count, count(*) - count(net) AS unpriced_count, sum(net) AS open_net
FROM (SELECT *, DATE '2024-04-30' - CAST(order_date AS DATE) AS age FROM ${order_prices} WHERE status = 'open')
GROUP BY ALL
