SELECT discount_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, discount_name,
       count(*) AS order_count, sum(o.gross) AS gross, sum(o.gross - o.net) AS discount, sum(o.net) AS net
FROM ${order_prices} o
JOIN discounts ON discount_id = o.discount
WHERE status = 'billed' AND order_date IS NOT NULL AND o.net IS NOT NULL
GROUP BY ALL
