SELECT * FROM guest_orders WHERE status = 'billed'
