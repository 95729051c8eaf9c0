WITH added AS (
    SELECT CAST(max(content) FILTER (column_name = 'order_id') AS BIGINT) AS order_id,
           CAST(max(if(given, content, '1')) FILTER (column_name = 'qty') AS INTEGER) AS qty
    FROM ${load_staged_rows} JOIN ${staged_cells} USING (row_no)
    WHERE target_table = 'orders_details' AND verdict = 'accepted'
    GROUP BY row_no
)
SELECT order_id, count(*) FILTER (is_new) AS lines_added, count(*) AS line_count,
       count(*) - count(qty) AS null_qty_lines, CAST(sum(qty) AS BIGINT) AS total_qty
FROM (SELECT *, true AS is_new FROM added UNION ALL SELECT order_id, qty, false FROM orders_details)
GROUP BY order_id
HAVING bool_or(is_new)
