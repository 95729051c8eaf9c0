SELECT lag(bill_id) OVER by_id + 1 AS first_missing, bill_id - 1 AS last_missing,
       lag(date_paid) OVER by_id AS paid_before, date_paid AS paid_after
FROM bills
WINDOW by_id AS (ORDER BY bill_id)
QUALIFY first_missing <= last_missing
