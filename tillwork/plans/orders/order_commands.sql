-- Each edit and bill request once, with what it assigns and whether that is valid.
SELECT *,
       (NOT sets_waiter OR coalesce(waiter IN (SELECT employee_id FROM employees), false))
       AND (NOT sets_discount OR discount IS NULL OR discount IN (SELECT discount_id FROM discounts)) AS valid
FROM (
    SELECT DISTINCT seq, ts, actor, order_id, op, waiter, order_date, discount,
           if(op = 'bill', 'billed', status) AS status,
           op = 'update' AND coalesce(list_contains(set_cols, 'waiter'), false) AS sets_waiter,
           op = 'update' AND coalesce(list_contains(set_cols, 'order_date'), false) AS sets_date,
           op = 'update' AND coalesce(list_contains(set_cols, 'discount'), false) AS sets_discount,
           op = 'bill' OR coalesce(list_contains(set_cols, 'status'), false) AS sets_status
    FROM order_changes
    WHERE op IN ('update', 'bill')
)
