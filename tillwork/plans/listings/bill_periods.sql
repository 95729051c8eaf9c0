SELECT bill_id, CAST(year(date_paid) AS INTEGER) AS bill_year, CAST(month(date_paid) AS INTEGER) AS bill_month,
       CAST(day(date_paid) AS INTEGER) AS day_of_month
FROM bills
