WITH orders AS (
    SELECT order_id, status, count(bill_id) AS bill_count, sum(paid_amount) AS billed_total,
           bool_or(date_paid < order_date) AS early
    FROM guest_orders LEFT JOIN bills USING (order_id)
    GROUP BY ALL
)
SELECT order_id, finding, status, bill_count, billed_total
FROM (
    SELECT *, 'billed_without_bill' AS finding FROM orders WHERE status = 'billed' AND bill_count = 0
    UNION ALL SELECT *, 'bill_but_editable' FROM orders WHERE status IS DISTINCT FROM 'billed' AND bill_count > 0
    UNION ALL SELECT *, 'several_bills' FROM orders WHERE bill_count > 1
    UNION ALL SELECT *, 'bill_before_order' FROM orders WHERE early
)
