WITH placed AS (
    SELECT month_start, employee_id, full_name, revenue,
           rank() OVER (PARTITION BY month_start ORDER BY revenue DESC) AS place
    FROM ${refresh_waiter_revenue} JOIN ${staff_names} ON employee_id = waiter
    WHERE revenue IS NOT NULL
)
SELECT p.*, earlier.place AS previous_place
FROM placed p
LEFT JOIN placed earlier
    ON earlier.employee_id = p.employee_id AND earlier.month_start = p.month_start - INTERVAL 1 MONTH
WHERE p.place <= 10
