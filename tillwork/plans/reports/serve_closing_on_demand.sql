SELECT * EXCLUDE (bill_day)
FROM (
    VALUES ('first', DATE '2024-04-25'), ('second', DATE '2024-04-26'), ('first', DATE '2023-04-26')
) AS calls (reader, report_day)
JOIN ${close_orders_backfill} ON bill_day = report_day
