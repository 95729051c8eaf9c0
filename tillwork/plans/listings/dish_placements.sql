SELECT menu_l2_id, menu_l1_id, meal_id, menu_l1_name, meal_name
FROM menu_level2 JOIN menu_level1 ON menu_l1_id = menu_l1 JOIN meals ON meal_id = meal
