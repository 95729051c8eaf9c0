WITH marked AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY actor ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ${edits_of_billed_orders}
)
SELECT actor, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS attempt_count, count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor ORDER BY ts) AS burst FROM marked)
GROUP BY actor, burst
