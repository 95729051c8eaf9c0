WITH commands AS ${order_commands},
versions AS (
    SELECT *, CAST(NULL AS BIGINT) AS from_seq FROM guest_orders
    UNION ALL
    SELECT order_id, new_waiter, new_date, new_discount, new_status, seq
    FROM ${replayed_commands}
    WHERE effective AND (new_waiter IS DISTINCT FROM old_waiter OR new_date IS DISTINCT FROM old_date
                         OR new_discount IS DISTINCT FROM old_discount OR new_status IS DISTINCT FROM old_status)
)
SELECT order_id, CAST(row_number() OVER in_order - 1 AS INTEGER) AS version_no,
       from_seq, lead(from_seq) OVER in_order AS to_seq, waiter, order_date, discount, status
FROM versions
WINDOW in_order AS (PARTITION BY order_id ORDER BY from_seq NULLS FIRST)
