WITH edges AS (
    SELECT employee_id, CAST(time_start AS DATE) AS work_day,
           epoch_us(unnest([time_start, time_finish])) AS moment, unnest([1, -1]) AS step
    FROM ${sound_shifts}
), stretches AS (
    SELECT *, sum(step) OVER in_time AS depth, lead(moment) OVER in_time - moment AS span
    FROM edges
    WINDOW in_time AS (PARTITION BY employee_id, work_day ORDER BY moment)
), worked AS (
    SELECT employee_id, work_day, sum(span) FILTER (depth > 0) // 60000000 AS on_duty FROM stretches GROUP BY ALL
)
SELECT employee_id, CAST(date_trunc('month', work_day) AS DATE) AS month_start, count(*) AS days_worked,
       CAST(sum(on_duty) AS BIGINT) AS worked_minutes,
       CAST(sum(greatest(on_duty, work_hours * 60) - work_hours * 60) AS BIGINT) AS overtime_minutes,
       CAST(sum(work_hours * 60 - least(on_duty, work_hours * 60)) AS BIGINT) AS short_minutes
FROM worked JOIN employees USING (employee_id) LEFT JOIN positions ON title_id = job_title
GROUP BY ALL
