SELECT order_id, seq, bill_id, paid_amount, date_paid FROM ${make_bills} WHERE outcome = 'issued'
