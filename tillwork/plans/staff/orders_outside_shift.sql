SELECT order_id, waiter, order_date,
       max(time_finish) FILTER (time_finish <= order_date) AS previous_finish,
       min(time_start) FILTER (time_start > order_date) AS next_start
FROM guest_orders LEFT JOIN ${sound_shifts} ON employee_id = waiter
WHERE order_date IS NOT NULL
GROUP BY order_id, waiter, order_date
HAVING count(*) FILTER (time_start <= order_date AND order_date < time_finish) = 0
