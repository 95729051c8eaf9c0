SELECT iso_weekday, order_hour, order_count,
       waits[(50 * order_count + 99) // 100] AS p50_seconds,
       waits[(90 * order_count + 99) // 100] AS p90_seconds,
       waits[(99 * order_count + 99) // 100] AS p99_seconds
FROM (
    SELECT CAST(isodow(order_date) AS INTEGER) AS iso_weekday, CAST(hour(order_date) AS INTEGER) AS order_hour,
           count(*) AS order_count, list(wait ORDER BY wait) AS waits
    FROM ${order_visits}
    GROUP BY ALL
)
