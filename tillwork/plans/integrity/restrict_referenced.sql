SELECT table_name AS parent_table, key_value AS parent_id,
       count(child_table) FILTER (child_table <> 'orders_details' OR child_column <> 'order_id') AS reference_count,
       reference_count = 0 AS allowed
FROM ${stored_key_values} LEFT JOIN ${foreign_key_values} USING (table_name, key_value)
WHERE table_name NOT IN ('menu_level2', 'bills')
GROUP BY table_name, key_value
