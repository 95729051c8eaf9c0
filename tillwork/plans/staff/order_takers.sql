-- The employees who may take orders.
SELECT employee_id FROM ${staff_terms} WHERE title_name IN ('waiter', 'administrator')
