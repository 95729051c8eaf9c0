SELECT DISTINCT b.seq AS bill_seq, u.seq AS update_seq, order_id, u.actor, u.actor = b.actor AS same_actor,
       (epoch_us(u.ts) - epoch_us(b.ts)) // 1000000 AS seconds_after
FROM order_changes b JOIN order_changes u USING (order_id)
WHERE b.op = 'bill' AND u.op = 'update' AND u.ts > b.ts AND u.ts <= b.ts + INTERVAL 60 MINUTE
