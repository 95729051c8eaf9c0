SELECT * FROM guest_orders
UNION ALL
SELECT * EXCLUDE (seq, outcome) FROM ${admit_orders} WHERE outcome = 'admitted'
