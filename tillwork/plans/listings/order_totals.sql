SELECT order_id, sum(gross) AS gross, sum(discount) AS discount, sum(net) AS net FROM ${line_amounts} GROUP BY order_id
