SELECT seq,
       (SELECT coalesce(max(order_id), 0) FROM guest_orders) + row_number() OVER (ORDER BY seq) AS order_id,
       waiter, order_date, discount, status,
       CASE WHEN waiter IS NULL OR waiter NOT IN ${order_takers} THEN 'wrong_role'
            WHEN discount IS NOT NULL AND discount NOT IN (SELECT discount_id FROM discounts) THEN 'unknown_discount'
            ELSE 'admitted' END AS outcome
FROM ${pending_orders}
