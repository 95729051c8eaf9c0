SELECT actor AS account, op, count(DISTINCT seq) AS command_count FROM order_changes GROUP BY ALL
