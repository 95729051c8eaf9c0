-- Each staged row with its batch, its verdict in a row-by-row load, and the keys and unique values that it gives.
SELECT row_no, s.batch_id, verdict,
       list(table_name || role || content) FILTER (role IN ('key', 'unique') AND content IS NOT NULL) AS claims
FROM (SELECT DISTINCT row_no, batch_id FROM staged_rows) s
JOIN ${load_staged_rows} USING (row_no)
LEFT JOIN ${staged_cells} USING (row_no)
GROUP BY ALL
