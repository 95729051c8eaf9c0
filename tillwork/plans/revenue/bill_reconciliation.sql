SELECT bill_id, order_id, paid_amount, net AS repriced, paid_amount - net AS difference,
       CASE WHEN paid_amount > net THEN 'overbilled' WHEN paid_amount < net THEN 'underbilled'
            WHEN net IS NULL THEN 'cannot_price' ELSE 'amount_missing' END AS finding
FROM bills JOIN ${order_prices} USING (order_id)
WHERE paid_amount IS DISTINCT FROM net
