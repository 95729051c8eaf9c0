SELECT actor, window_start, count(*) AS attempt_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT actor, ts, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM ${edits_of_billed_orders}
)
GROUP BY ALL
HAVING count(*) >= 3
