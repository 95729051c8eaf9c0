SELECT actor, count(DISTINCT seq) AS command_count, count(*) - count(DISTINCT seq) AS copy_count,
       count(DISTINCT seq) FILTER (behind > 0) AS lagging_count, max(behind) // 1000000 AS max_lag_seconds
FROM (SELECT actor, seq, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS behind FROM order_changes)
GROUP BY actor
