SELECT discount_id, discount_name,
       if(discount_sum = 0, '0', CAST(CAST(discount_sum * 100 AS DECIMAL(9, 2)) AS VARCHAR)) AS percentage
FROM discounts
