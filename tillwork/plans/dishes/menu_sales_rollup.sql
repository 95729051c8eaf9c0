WITH placed AS MATERIALIZED (
    SELECT menu_l1_id, menu_l2_name AS category, line_no, meal_id, qty, gross
    FROM ${sold_lines} JOIN menu_level2 ON meal = meal_id JOIN menu_level1 ON menu_l1_id = menu_l1
)
SELECT grain, menu_l1_id, category, count(DISTINCT meal_id) AS meal_count,
       CAST(sum(qty) AS BIGINT) AS portions, sum(gross) AS gross
FROM (
    SELECT 'category' AS grain, * FROM placed
    UNION SELECT 'menu', * REPLACE (NULL AS category) FROM placed
    UNION SELECT 'total', * REPLACE (NULL AS category, NULL AS menu_l1_id) FROM placed
)
GROUP BY ALL
