WITH judged AS (
    SELECT v.row_no, v.verdict,
           CAST(max(content) FILTER (column_name = 'meal_id') AS BIGINT) AS given_id,
           max(content) FILTER (column_name = 'meal_name') AS meal_name,
           CAST(max(content) FILTER (column_name = 'meal_cost') AS DECIMAL(12, 2)) AS meal_cost
    FROM ${load_staged_rows} v
    LEFT JOIN ${staged_cells} c ON c.row_no = if(v.verdict = 'accepted', v.row_no, NULL)
    WHERE v.target_table = 'meals'
    GROUP BY ALL
), ids AS (
    SELECT meal_id FROM meals UNION ALL SELECT given_id FROM judged
)
SELECT row_no, verdict,
       CASE WHEN verdict = 'accepted' THEN coalesce(
           given_id,
           (SELECT coalesce(max(meal_id), 0) FROM ids)
           + row_number() OVER (PARTITION BY verdict, given_id ORDER BY row_no)
       ) END AS meal_id,
       meal_name, meal_cost
FROM judged
