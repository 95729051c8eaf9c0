WITH members AS (SELECT *, count(*) OVER (PARTITION BY meal_id) AS orders FROM ${order_baskets})
SELECT *, CAST(pair_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.meal_id AS meal_a, b.meal_id AS meal_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.meal_id < b.meal_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
