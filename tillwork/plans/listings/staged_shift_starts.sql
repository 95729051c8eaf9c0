SELECT row_no, literal AS written, TRY_CAST(content AS TIMESTAMP) AS time_start
FROM ${staged_cells}
WHERE column_name = 'time_start'
