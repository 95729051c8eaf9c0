SELECT title, count(DISTINCT employee_id) AS staff_count,
       count(*) FILTER (status = 'open') AS open_count,
       count(*) FILTER (status = 'billed') AS billed_count,
       count(*) FILTER (status IS NULL OR status NOT IN ('open', 'billed')) AS other_count
FROM guest_orders JOIN ${employee_sheet} ON employee_id = waiter
GROUP BY title
