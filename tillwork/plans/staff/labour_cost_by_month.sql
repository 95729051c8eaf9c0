SELECT month_start, title_id, headcount, CAST(headcount * title_salary AS DECIMAL(38, 2)) AS salary_cost,
       month_revenue, CAST(salary_cost AS DOUBLE) / nullif(month_revenue, 0) AS cost_share
FROM (
    SELECT CAST(date_trunc('month', time_start) AS DATE) AS month_start, title_id, title_salary,
           count(DISTINCT employee_id) AS headcount
    FROM ${sound_shifts} JOIN employees USING (employee_id) JOIN positions ON title_id = job_title
    GROUP BY ALL
)
LEFT JOIN (
    SELECT CAST(date_trunc('month', date_paid) AS DATE) AS month_start, sum(paid_amount) AS month_revenue
    FROM bills
    GROUP BY ALL
) USING (month_start)
