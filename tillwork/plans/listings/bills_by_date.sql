SELECT * FROM bills ORDER BY date_paid NULLS LAST, bill_id
