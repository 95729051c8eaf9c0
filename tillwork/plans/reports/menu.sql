SELECT menu_l1_name AS menu_name, menu_l2_name AS category, meal_name, meal_cost AS price,
       rank() OVER (ORDER BY menu_l1_name NULLS LAST, menu_l2_name NULLS LAST, meal_name NULLS LAST) AS sort_pos
FROM menu_level2 p
JOIN menu_level1 ON menu_l1_id = p.menu_l1
JOIN meals ON meal_id = p.meal
