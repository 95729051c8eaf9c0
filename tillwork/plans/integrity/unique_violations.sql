SELECT table_name, column_name, content AS repeated_value,
       count(*) FILTER (stored) AS stored_count, count(*) FILTER (NOT stored) AS staged_count
FROM (
    SELECT *, true AS stored FROM ${stored_unique_values}
    UNION ALL
    SELECT table_name, column_name, content, false FROM ${staged_cells} WHERE role = 'unique'
)
WHERE content IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
