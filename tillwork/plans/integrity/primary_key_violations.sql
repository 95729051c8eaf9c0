SELECT table_name, key_value, count(*) FILTER (stored) AS stored_count, count(*) FILTER (NOT stored) AS staged_count
FROM (
    SELECT *, true AS stored FROM ${stored_key_values}
    UNION ALL
    SELECT table_name, TRY_CAST(content AS BIGINT), false
    FROM ${staged_cells}
    WHERE role = 'key' AND given AND (literal IS NULL OR content IS NOT NULL)
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
