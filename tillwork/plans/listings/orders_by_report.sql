SELECT CASE status WHEN 'open' THEN 'open_orders' WHEN 'billed' THEN 'close_orders' END AS report,
       count(*) AS order_count
FROM guest_orders
GROUP BY ALL
