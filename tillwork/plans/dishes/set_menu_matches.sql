WITH lunches AS (
    SELECT menu_l1, menu_l2_name AS set_name, list(DISTINCT meal) AS courses
    FROM menu_level2
    WHERE menu_l1 IS NOT NULL AND menu_l2_name IS NOT NULL AND meal IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT meal) BETWEEN 3 AND 5
), portions AS (
    SELECT order_id, meal_id, CAST(sum(qty) AS BIGINT) AS qty
    FROM orders_details JOIN guest_orders USING (order_id)
    GROUP BY ALL
    HAVING sum(qty) > 0
)
SELECT order_id, menu_l1, set_name, CAST(len(courses) AS INTEGER) AS set_size, min(qty) AS full_sets
FROM portions JOIN lunches ON list_contains(courses, meal_id)
GROUP BY order_id, menu_l1, set_name, courses
HAVING list_has_all(list(meal_id), courses)
