SELECT DISTINCT seq,
       if(list_contains(set_cols, 'waiter'), waiter, NULL) AS waiter,
       if(list_contains(set_cols, 'order_date'), order_date, ts) AS order_date,
       if(list_contains(set_cols, 'discount'), discount, 1) AS discount,
       if(list_contains(set_cols, 'status'), status, 'open') AS status
FROM order_changes
WHERE op = 'insert'
