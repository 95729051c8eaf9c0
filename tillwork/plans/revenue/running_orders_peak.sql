WITH visits AS (SELECT * FROM ${order_visits} WHERE first_paid > order_date),
starts AS (
    SELECT s.order_id, s.order_date, count(*) AS running
    FROM visits s JOIN visits v ON v.order_date <= s.order_date AND v.first_paid > s.order_date
    GROUP BY ALL
)
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS started_count, max(running) AS peak_running,
       first(order_date ORDER BY running DESC, order_date) AS peak_time
FROM starts
GROUP BY ALL
