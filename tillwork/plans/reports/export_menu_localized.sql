SELECT menu_name, category, meal_name, price,
       rank() OVER (
           ORDER BY icu_sort_key(menu_name, 'ru') NULLS LAST, icu_sort_key(category, 'ru') NULLS LAST,
                    icu_sort_key(meal_name, 'ru') NULLS LAST
       ) AS sort_pos
FROM ${menu}
