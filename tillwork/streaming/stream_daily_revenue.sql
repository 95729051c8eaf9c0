SELECT CAST(date_paid AS DATE) AS bill_day, count(*) AS bill_count, sum(paid_amount) AS revenue
FROM bills
WHERE date_paid IS NOT NULL
GROUP BY ALL
