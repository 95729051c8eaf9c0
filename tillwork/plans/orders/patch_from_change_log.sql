WITH commands AS ${order_commands},
replayed AS ${replayed_commands},
all_bills AS (FROM bills UNION ALL BY NAME FROM ${bills_from_change_log})
SELECT o.*, count(b.order_id) AS bill_count, sum(b.paid_amount) AS paid_total
FROM ${final_orders} o
LEFT JOIN all_bills b ON b.order_id = o.order_id
WHERE o.order_id IN (SELECT order_id FROM replayed WHERE effective)
GROUP BY ALL
