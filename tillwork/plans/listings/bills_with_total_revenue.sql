SELECT bill_id, paid_amount, sum(paid_amount) OVER () AS total_revenue FROM bills
