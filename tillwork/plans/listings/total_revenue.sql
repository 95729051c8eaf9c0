SELECT sum(paid_amount) AS total_revenue FROM bills
