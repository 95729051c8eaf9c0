SELECT employee_id, title_name, title_salary, work_hours FROM employees JOIN positions ON title_id = job_title
