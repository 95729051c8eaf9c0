SELECT month_start, menu_l1_id, category, meal_id, portions,
       rank() OVER (PARTITION BY month_start, menu_l1_id, category ORDER BY portions DESC) AS place
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, meal_id, CAST(sum(qty) AS BIGINT) AS portions
    FROM ${sold_lines}
    GROUP BY ALL
)
JOIN (
    SELECT DISTINCT menu_l1_id, menu_l2_name AS category, meal AS meal_id
    FROM menu_level2 JOIN menu_level1 ON menu_l1_id = menu_l1
) USING (meal_id)
WHERE month_start IS NOT NULL AND category IS NOT NULL AND portions > 0
QUALIFY place <= 3
