-- The amounts among which approx_bill_quantiles chooses, by month and overall.
SELECT CAST(date_trunc('month', date_paid) AS DATE) AS month_start, list(paid_amount ORDER BY paid_amount) AS amounts
FROM bills
WHERE paid_amount IS NOT NULL AND date_paid IS NOT NULL
GROUP BY ROLLUP (month_start)
