SELECT * EXCLUDE (order_id) FROM ${admit_orders}
