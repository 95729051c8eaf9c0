WITH commands AS ${order_commands},
replayed AS ${replayed_commands}
SELECT o.*,
       EXISTS (SELECT 1 FROM bills b WHERE b.order_id = o.order_id)
       OR EXISTS (SELECT 1 FROM commands c WHERE c.order_id = o.order_id AND c.op = 'bill') AS has_bill
FROM ${final_orders} o
