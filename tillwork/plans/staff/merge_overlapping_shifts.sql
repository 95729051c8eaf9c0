WITH marked AS (
    SELECT *, coalesce(time_start > max(time_finish) OVER (
               PARTITION BY employee_id ORDER BY time_start, time_finish
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ${sound_shifts}
)
SELECT employee_id, min(time_start) AS spell_start, max(time_finish) AS spell_finish, count(*) AS shift_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY time_start) AS spell FROM marked)
GROUP BY employee_id, spell
