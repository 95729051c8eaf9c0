SELECT CASE grouping(bill_year, bill_month, day_of_month)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN if(bill_year IS NULL, 'undated', 'year') ELSE 'total'
       END AS grain,
       bill_year, bill_month, day_of_month,
       count(*) AS bill_count, count(*) - count(paid_amount) AS unpriced_count, sum(paid_amount) AS revenue
FROM bills JOIN ${bill_periods} USING (bill_id)
GROUP BY ROLLUP (bill_year, bill_month, day_of_month)
HAVING bill_year IS NOT NULL OR grouping(bill_month) = 1
