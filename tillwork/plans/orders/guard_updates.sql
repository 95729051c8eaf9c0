WITH commands AS (SELECT * FROM ${order_commands} WHERE op = 'update'),
replayed AS ${replayed_commands}
SELECT o.*,
       count(*) FILTER (outcome = 'applied') AS applied_count,
       count(*) FILTER (outcome = 'blocked') AS blocked_count,
       count(*) FILTER (outcome = 'invalid') AS invalid_count
FROM ${final_orders} o
LEFT JOIN replayed r ON r.order_id = o.order_id
GROUP BY ALL
