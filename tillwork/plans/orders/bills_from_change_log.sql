WITH commands AS ${order_commands}
SELECT r.order_id, r.seq, r.old_discount AS discount,
       CAST(p.gross * (1 - d.discount_sum) AS DECIMAL(28, 6)) AS paid_amount, r.ts AS date_paid
FROM ${replayed_commands} r
JOIN ${order_prices} p ON p.order_id = r.order_id
LEFT JOIN discounts d ON d.discount_id = r.old_discount
WHERE r.issues
