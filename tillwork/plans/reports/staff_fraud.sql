WITH commands AS ${order_commands}
SELECT ts AS action_time, actor, action_text, rank() OVER (ORDER BY ts) AS sort_pos FROM ${audited_commands}
