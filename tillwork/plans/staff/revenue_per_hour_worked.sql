SELECT employee_id, revenue,
       CAST(coalesce(sum(epoch_us(spell_finish) - epoch_us(spell_start)), 0) // 60000000 AS BIGINT) AS worked_minutes,
       CAST(revenue AS DOUBLE) * 60 / nullif(worked_minutes, 0) AS revenue_per_hour
FROM ${stream_staff_rating} LEFT JOIN ${merge_overlapping_shifts} USING (employee_id)
GROUP BY employee_id, revenue
