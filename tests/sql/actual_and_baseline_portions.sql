-- The columns of forecast_meal_demand that do not depend on its model.
WITH daily AS (
    SELECT meal_id, CAST(order_date AS DATE) AS sold_on, CAST(sum(qty) AS BIGINT) AS portions
    FROM orders_details JOIN guest_orders USING (order_id)
    WHERE qty > 0
    GROUP BY ALL
)
SELECT g.meal_id, DATE '2024-04-03' + ahead AS forecast_day,
       coalesce(a.portions, 0) AS actual, coalesce(b.portions, 0) AS baseline
FROM (SELECT meal_id, CAST(unnest(range(28)) AS INTEGER) AS ahead FROM meals) g
LEFT JOIN daily a ON a.meal_id = g.meal_id AND a.sold_on = DATE '2024-04-03' + ahead
LEFT JOIN daily b ON b.meal_id = g.meal_id AND b.sold_on = DATE '2024-03-27' + ahead % 7
