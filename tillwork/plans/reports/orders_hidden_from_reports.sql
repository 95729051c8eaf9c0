SELECT * FROM (
    SELECT o.order_id,
           CASE WHEN o.status IS NULL OR o.status NOT IN ('open', 'billed') THEN 'other_status'
                WHEN o.waiter NOT IN (SELECT employee_id FROM employees) THEN 'unknown_waiter'
                WHEN o.waiter NOT IN (SELECT employee_id FROM ${employee_sheet}) THEN 'no_position'
                WHEN o.discount IS NULL OR o.discount NOT IN (SELECT discount_id FROM discounts) THEN 'no_card'
                WHEN NOT o.has_lines THEN 'no_lines'
                WHEN o.status = 'billed' AND NOT EXISTS (
                    SELECT 1 FROM bills b WHERE b.order_id = o.order_id AND b.date_paid IS NOT NULL
                ) THEN 'no_dated_bill' END AS reason,
           o.status, o.gross
    FROM ${order_prices} o
)
WHERE reason IS NOT NULL
