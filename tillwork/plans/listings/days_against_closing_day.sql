SELECT CAST(date_paid AS DATE) AS bill_day, sum(paid_amount) AS revenue,
       sum(paid_amount) - (SELECT sum(paid_amount) FROM ${bills_of_day}) AS above_closing_day
FROM bills
GROUP BY bill_day
