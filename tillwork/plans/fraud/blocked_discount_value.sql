SELECT actor, CAST(sum(attempts) AS BIGINT) AS attempt_count, count(*) AS order_count,
       sum(greatest(worst, 0)) AS value_at_risk
FROM (
    SELECT actor, order_id, count(*) AS attempts, max(o.gross * (d.discount_sum - o.rate)) AS worst
    FROM ${edits_of_billed_orders} c
    JOIN ${order_prices} o USING (order_id)
    JOIN discounts d ON d.discount_id = c.discount
    WHERE list_contains(set_cols, 'discount') AND d.discount_sum IS NOT NULL AND o.net IS NOT NULL
    GROUP BY ALL
)
GROUP BY actor
