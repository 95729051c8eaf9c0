WITH requests AS (
    SELECT order_id, min(seq) AS bill_seq, min_by(ts, seq) AS bill_ts FROM order_changes WHERE op = 'bill' GROUP BY ALL
), last_changes AS (
    SELECT * FROM order_changes JOIN requests USING (order_id)
    WHERE op = 'update' AND list_contains(set_cols, 'discount') AND seq < bill_seq
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT order_id, o.waiter, c.actor, c.seq AS update_seq, bill_seq, was.discount_sum AS old_rate,
       asked.discount_sum AS new_rate, (epoch_us(bill_ts) - epoch_us(c.ts)) // 1000000 AS seconds_before
FROM last_changes c
JOIN guest_orders o USING (order_id)
JOIN discounts was ON was.discount_id = o.discount
JOIN discounts asked ON asked.discount_id = c.discount
WHERE o.status IS DISTINCT FROM 'billed' AND asked.discount_sum > was.discount_sum
  AND c.ts BETWEEN bill_ts - INTERVAL 10 MINUTE AND bill_ts
