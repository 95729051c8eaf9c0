SELECT order_id, count(*) AS line_count, sum(gross) AS gross, sum(net) AS net
FROM ${line_amounts} JOIN guest_orders USING (order_id)
WHERE status = 'open' AND qty IS NOT NULL
GROUP BY order_id
