WITH holders AS (
    SELECT order_id, NULL AS seq, waiter FROM guest_orders
    UNION
    SELECT order_id, seq, waiter FROM order_changes
    WHERE op = 'update' AND list_contains(set_cols, 'waiter') AND order_id IN (SELECT order_id FROM guest_orders)
),
turns AS (
    SELECT order_id, waiter AS employee_id,
           seq IS NOT NULL AND lag(waiter) OVER in_turn IS DISTINCT FROM waiter AS receives,
           lead(seq) OVER in_turn IS NULL AS keeps,
           lead(waiter) OVER in_turn IS DISTINCT FROM waiter AS differs_from_next
    FROM holders
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
)
SELECT employee_id,
       count(*) FILTER (receives) AS bills_in,
       count(*) FILTER (differs_from_next AND NOT keeps) AS bills_out,
       count(*) FILTER (keeps) AS bill_count,
       sum(paid_amount) FILTER (keeps) AS revenue
FROM turns
JOIN bills USING (order_id)
JOIN employees USING (employee_id)
GROUP BY employee_id
