-- The stored orders after the commands in a relation named replayed.
SELECT o.order_id,
       if(r.seq IS NULL, o.waiter, r.new_waiter) AS waiter,
       if(r.seq IS NULL, o.order_date, r.new_date) AS order_date,
       if(r.seq IS NULL, o.discount, r.new_discount) AS discount,
       if(r.seq IS NULL, o.status, r.new_status) AS status
FROM guest_orders o
LEFT JOIN (
    SELECT * FROM replayed WHERE effective QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
) r ON r.order_id = o.order_id
