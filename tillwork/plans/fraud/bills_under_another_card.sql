SELECT bill_id, order_id, waiter, o.rate AS stored_rate, d.discount_sum AS billed_rate,
       count(*) AS matching_cards, o.net - paid_amount AS shortfall
FROM bills
JOIN ${order_prices} o USING (order_id)
JOIN discounts d ON paid_amount = o.gross * (1 - d.discount_sum)
WHERE o.gross <> 0 AND d.discount_sum IS DISTINCT FROM o.rate
GROUP BY ALL
