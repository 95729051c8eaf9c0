SELECT * FROM bills ORDER BY paid_amount DESC NULLS FIRST, bill_id
