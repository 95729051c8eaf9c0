SELECT employee_id, secondname || ' ' || firstname || ' ' || middlename AS full_name FROM employees
