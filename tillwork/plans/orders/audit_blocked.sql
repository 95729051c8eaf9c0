WITH commands AS (SELECT * FROM ${order_commands} WHERE op = 'update')
SELECT row_number() OVER (ORDER BY seq) AS fraud_id, actor AS fraud_user, ts AS date_action, action_text
FROM ${audited_commands}
