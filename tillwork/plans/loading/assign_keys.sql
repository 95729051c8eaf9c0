SELECT row_no, table_name AS target_table,
       coalesce(last_key, 0) + row_number() OVER (PARTITION BY table_name ORDER BY row_no) AS new_id
FROM ${staged_cells}
LEFT JOIN (SELECT table_name, max(key_value) AS last_key FROM ${stored_key_values} GROUP BY ALL) USING (table_name)
WHERE role = 'key' AND NOT given
