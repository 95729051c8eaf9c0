WITH counted AS (
    SELECT table_name, column_name, row_count, null_count FROM ${create_database}
    UNION ALL
    SELECT 'frauds_archive', column_name, row_count, row_count - filled_count
    FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM frauds_archive)
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count
    )
    UNION ALL
    SELECT table_name, unnest(column_names), 0, 0
    FROM (
        VALUES ('outcomes', ['seq', 'order_id', 'op', 'outcome']),
               ('id_counters', ['table_name', 'last_id']),
               ('order_origins', ['order_id', 'first_id', 'opened_seq', 'audited_count']),
               ('archived_revenue', ['waiter', 'bill_count', 'revenue'])
    ) AS unwritten (table_name, column_names)
)
SELECT *, CAST(CASE column_name
           WHEN 'title_salary' THEN (SELECT CAST(sum(title_salary) AS DECIMAL(38, 6)) FROM positions)
           WHEN 'meal_cost' THEN (SELECT CAST(sum(meal_cost) AS DECIMAL(38, 6)) FROM meals)
           WHEN 'paid_amount' THEN (SELECT sum(paid_amount) FROM bills)
       END AS DECIMAL(38, 6)) AS amount
FROM counted
