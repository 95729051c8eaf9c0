SELECT * EXCLUDE (bill_day) FROM ${close_orders_backfill} WHERE bill_day = DATE '2024-04-26'
