SELECT b.*,
       CASE WHEN b.order_id IS NULL THEN 'none'
            WHEN o.status = 'billed' THEN 'audited' ELSE 'closed' END AS order_effect
FROM (
    SELECT row_no,
           CAST(max(content) FILTER (column_name = 'order_id') AS BIGINT) AS order_id,
           CAST(max(if(given, content, '0')) FILTER (column_name = 'paid_amount') AS DECIMAL(28, 6)) AS paid_amount,
           CAST(max(if(given, content, CAST(received_at AS VARCHAR))) FILTER (column_name = 'date_paid') AS TIMESTAMP)
               AS date_paid
    FROM ${load_staged_rows} JOIN ${staged_cells} USING (row_no)
    WHERE target_table = 'bills' AND verdict = 'accepted'
    GROUP BY row_no
) b
LEFT JOIN guest_orders o ON o.order_id = b.order_id
