WITH entries AS (
    SELECT row_no, max(content) FILTER (column_name = 'meal_name') AS meal_name,
           CAST(max(content) FILTER (column_name = 'meal_cost') AS DECIMAL(12, 2)) AS price
    FROM ${staged_cells}
    WHERE table_name = 'meals'
    GROUP BY row_no
), listed AS (
    SELECT * FROM entries
    WHERE meal_name IS NOT NULL AND price IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY meal_name)
)
SELECT meal_id, meal_name, coalesce(price, m.meal_cost) AS meal_cost, m.meal_cost AS old_cost,
       if(price <> m.meal_cost, 'updated', 'unchanged') AS action
FROM meals m LEFT JOIN listed USING (meal_name)
UNION ALL
SELECT (SELECT coalesce(max(meal_id), 0) FROM meals) + row_number() OVER (ORDER BY row_no),
       meal_name, price, NULL, 'inserted'
FROM listed ANTI JOIN meals USING (meal_name)
