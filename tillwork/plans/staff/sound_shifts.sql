-- Each usable shift once.
SELECT DISTINCT * FROM time_sheet WHERE employee_id IS NOT NULL AND time_finish > time_start
