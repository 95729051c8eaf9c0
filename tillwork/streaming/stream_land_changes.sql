SELECT CAST(ts AS DATE) AS change_day, op,
       count(*) FILTER (usable) AS landed_count, count(*) FILTER (NOT usable) AS quarantined_count,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (
    SELECT DISTINCT seq, ts, op,
           op = 'insert' OR (op IN ('update', 'bill', 'delete', 'rekey') AND order_id IS NOT NULL) AS usable
    FROM order_changes
)
GROUP BY ALL
