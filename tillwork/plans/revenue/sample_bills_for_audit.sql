SELECT *,
       CAST(floor(running_total) AS BIGINT) // 50000
       - CAST(floor(running_total - paid_amount) AS BIGINT) // 50000 AS hits
FROM (
    SELECT bill_id, paid_amount, sum(paid_amount) OVER (ORDER BY bill_id) AS running_total
    FROM bills
    WHERE paid_amount > 0
)
WHERE hits > 0
