WITH commands AS ${order_commands}
SELECT seq, order_id, op, outcome FROM ${replayed_commands}
