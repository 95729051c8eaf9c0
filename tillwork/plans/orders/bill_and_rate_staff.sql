SELECT e.employee_id, e.full_name, count(*) FILTER (NOT is_new) AS stored_bills,
       count(*) FILTER (is_new) AS new_bills, sum(paid_amount) AS revenue
FROM (
    SELECT order_id, paid_amount, false AS is_new FROM bills
    UNION ALL
    SELECT order_id, paid_amount, true FROM ${make_bills} WHERE outcome = 'issued'
)
JOIN guest_orders o USING (order_id)
JOIN ${staff_names} e ON e.employee_id = o.waiter
GROUP BY ALL
