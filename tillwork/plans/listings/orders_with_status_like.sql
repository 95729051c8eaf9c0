SELECT * FROM guest_orders WHERE starts_with(status, 'billed') AND status <> 'billed'
