SELECT row_no, table_name, column_name, if(given, 'explicit_null', 'omitted') AS cause
FROM ${staged_cells}
WHERE role = 'required' AND literal IS NULL
