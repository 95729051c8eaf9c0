SELECT order_id, coalesce(dishes, []) AS dishes, gross AS total_gross, rate, net AS amount_due
FROM ${order_prices}
LEFT JOIN (
    SELECT order_id, list(struct_pack(meal_id, meal_name, qty, gross) ORDER BY meal_id) AS dishes
    FROM (
        SELECT order_id, meal_id, meal_name, CAST(sum(l.qty) AS BIGINT) AS qty, sum(l.gross) AS gross
        FROM ${line_amounts} l JOIN meals USING (meal_id)
        WHERE l.qty IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY order_id
) USING (order_id)
WHERE order_id IN (SELECT order_id FROM order_changes WHERE op = 'bill')
