SELECT order_id,
       concat('(', order_id, ',', waiter, ',', '"' || CAST(order_date AS VARCHAR) || '"', ',', discount, ',',
              CASE WHEN regexp_full_match(status, '[^ \t\n\r\f\v,()"\\]+') THEN status
                   ELSE '"' || replace(replace(status, '\', '\\'), '"', '""') || '"' END,
              ')') AS row_text
FROM guest_orders
