SELECT DISTINCT o.order_id, o.order_date, e.full_name AS waiter_name,
       c.percentage || ' % discount on card ' || c.discount_name AS discount_label, m.meal_name, l.qty, l.net
FROM ${line_amounts} l
JOIN meals m USING (meal_id)
JOIN guest_orders o USING (order_id)
JOIN ${card_percentages} c ON c.discount_id = o.discount
JOIN ${employee_sheet} e ON e.employee_id = o.waiter
WHERE o.status = 'open'
