SELECT meal_name AS "Название блюда", meal_cost AS "Цена блюда" FROM meals
