SELECT v.row_no, v.verdict,
       CAST(max(content) FILTER (column_name = 'employee_id') AS BIGINT) AS employee_id,
       CAST(max(content) FILTER (column_name = 'time_start') AS TIMESTAMP) AS time_start,
       CAST(max(content) FILTER (column_name = 'time_finish') AS TIMESTAMP) AS time_finish
FROM ${load_staged_rows} v
LEFT JOIN ${staged_cells} c ON c.row_no = if(v.verdict = 'accepted', v.row_no, NULL)
WHERE v.target_table = 'time_sheet'
GROUP BY ALL
