SELECT *, rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS sort_pos
FROM (SELECT DISTINCT revenue, full_name FROM ${stream_staff_rating})
