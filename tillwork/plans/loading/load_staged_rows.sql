WITH cells AS MATERIALIZED ${staged_cells},
stored_keys AS MATERIALIZED ${stored_key_values},
flagged AS (
    SELECT c.*,
           if(column_name = 'discount' AND NOT given, '1', content) AS wanted,
           column_name = 'waiter' AND NOT EXISTS (
               SELECT 1 FROM ${order_takers} t WHERE CAST(t.employee_id AS VARCHAR) = c.content
           ) AS wrong_role
    FROM cells c
), screened AS (
    SELECT row_no,
           CASE WHEN bool_or(literal IS NOT NULL AND content IS NULL) THEN 'unreadable'
                WHEN bool_or(wrong_role) THEN 'wrong_role'
                WHEN bool_or(content IS NULL AND (role = 'required' OR (role = 'key' AND given))) THEN 'not_null'
                WHEN bool_or(parent_table IS NOT NULL AND wanted IS NOT NULL AND k.key_value IS NULL) THEN 'orphan'
           END AS fault
    FROM flagged f
    LEFT JOIN stored_keys k ON k.table_name = f.parent_table AND CAST(k.key_value AS VARCHAR) = f.wanted
    GROUP BY row_no
), pool AS (
    SELECT row_no, table_name, role, content
    FROM cells JOIN screened USING (row_no)
    WHERE fault IS NULL AND role IN ('key', 'unique') AND content IS NOT NULL
    UNION ALL SELECT NULL, table_name, 'key', CAST(key_value AS VARCHAR) FROM stored_keys
    UNION ALL SELECT NULL, table_name, 'unique', content FROM ${stored_unique_values}
), repeats AS (
    SELECT DISTINCT row_no FROM pool
    QUALIFY row_number() OVER (PARTITION BY table_name, role, content ORDER BY row_no NULLS FIRST) > 1
)
SELECT s.row_no, s.target_table,
       if(c.row_no IS NULL, 'malformed', coalesce(c.fault, if(r.row_no IS NULL, 'accepted', 'duplicate'))) AS verdict
FROM (SELECT DISTINCT row_no, target_table FROM staged_rows) s
LEFT JOIN screened c ON c.row_no = s.row_no
LEFT JOIN repeats r ON r.row_no = s.row_no
