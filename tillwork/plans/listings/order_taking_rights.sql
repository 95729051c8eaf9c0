SELECT employee_id,
       CASE WHEN title_name IS NULL THEN 'no_title'
            WHEN title_name IN ('waiter', 'administrator') THEN 'allowed' ELSE 'wrong_role' END AS permission
FROM employees LEFT JOIN positions ON title_id = job_title
