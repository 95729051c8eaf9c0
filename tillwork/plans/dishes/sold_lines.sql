-- The lines of billed orders that have a quantity and a known dish.
SELECT row_number() OVER () AS line_no, meal_id, qty, gross, order_date
FROM ${line_amounts} JOIN guest_orders USING (order_id)
WHERE status = 'billed' AND qty IS NOT NULL
