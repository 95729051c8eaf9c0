SELECT * FROM guest_orders WHERE discount <> 1
