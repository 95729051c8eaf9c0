-- The audit entries that a relation named commands gives rise to.
SELECT seq, ts, actor,
       concat('Attempt to change a closed order (', order_id, ',', new_waiter, ',',
              '"' || CAST(new_date AS VARCHAR) || '"', ',', new_discount, ',',
              CASE WHEN new_status = '' OR regexp_matches(new_status, '[ \t\n\r\f\v,()"\\]')
                   THEN '"' || replace(replace(new_status, '\', '\\'), '"', '""') || '"'
                   ELSE new_status END,
              ')') AS action_text
FROM ${replayed_commands}
WHERE outcome IN ('blocked', 'issued_audited')
