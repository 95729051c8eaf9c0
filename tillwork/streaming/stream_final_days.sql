WITH dated AS (SELECT bill_id, paid_amount, CAST(date_paid AS DATE) AS bill_day FROM bills WHERE date_paid IS NOT NULL),
runs AS (
    SELECT bill_id, min(bill_day) OVER ten AS earliest
    FROM dated
    WINDOW ten AS (ORDER BY bill_id ROWS 9 PRECEDING)
    QUALIFY count(*) OVER ten = 10
),
days AS (
    SELECT bill_day, (SELECT min(bill_id) FROM runs WHERE earliest >= bill_day + 2) AS closed_by
    FROM (SELECT DISTINCT bill_day FROM dated)
)
SELECT bill_day, closed_by,
       count(*) FILTER (NOT late) AS bill_count, sum(paid_amount) FILTER (NOT late) AS revenue,
       count(*) FILTER (late) AS late_count, sum(paid_amount) FILTER (late) AS late_revenue
FROM (SELECT *, coalesce(bill_id > closed_by, false) AS late FROM dated JOIN days USING (bill_day))
GROUP BY ALL
