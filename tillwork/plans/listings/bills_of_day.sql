SELECT * FROM bills WHERE date_paid >= TIMESTAMP '2024-04-26' AND date_paid < TIMESTAMP '2024-04-27'
