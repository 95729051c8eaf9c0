SELECT child_table, child_column, key_value AS missing_id, table_name AS parent_table, count(*) AS row_count
FROM ${foreign_key_values} ANTI JOIN ${stored_key_values} USING (table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
