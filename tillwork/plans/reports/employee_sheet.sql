SELECT employee_id, full_name, title_name AS title FROM ${staff_names} JOIN ${staff_terms} USING (employee_id)
