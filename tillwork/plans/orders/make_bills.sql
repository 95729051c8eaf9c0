WITH requests AS (
    SELECT c.seq, c.order_id, c.ts, o.net,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = c.order_id)
                     OR row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq) > 1 THEN 'duplicate'
                ELSE 'issued' END AS outcome
    FROM (SELECT DISTINCT seq, ts, order_id FROM order_changes WHERE op = 'bill') c
    LEFT JOIN ${order_prices} o ON o.order_id = c.order_id
)
SELECT seq, order_id, outcome,
       if(outcome = 'issued',
          (SELECT coalesce(max(bill_id), 0) FROM bills) + row_number() OVER (PARTITION BY outcome ORDER BY seq),
          NULL) AS bill_id,
       CAST(if(outcome = 'issued', net, NULL) AS DECIMAL(28, 6)) AS paid_amount,
       if(outcome = 'issued', ts, NULL) AS date_paid
FROM requests
