SELECT seq, order_id, outcome FROM ${apply_change_log}
