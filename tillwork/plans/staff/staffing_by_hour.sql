WITH presence AS (
    SELECT employee_id, unnest(range(date_trunc('hour', time_start), time_finish, INTERVAL 1 HOUR)) AS hour_start
    FROM ${sound_shifts}
    UNION ALL
    SELECT NULL, date_trunc('hour', order_date) FROM guest_orders WHERE order_date IS NOT NULL
)
SELECT hour_start, count(DISTINCT p.employee_id) AS staff_on_duty, count(DISTINCT t.employee_id) AS servers_on_duty,
       count(*) - count(p.employee_id) AS order_count, order_count / nullif(servers_on_duty, 0) AS orders_per_server
FROM presence p LEFT JOIN ${order_takers} t ON t.employee_id = p.employee_id
GROUP BY hour_start
