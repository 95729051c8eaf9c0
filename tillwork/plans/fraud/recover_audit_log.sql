WITH matched AS (
    SELECT *, '("(?:[^"\\]|""|\\\\)*"|[^ \t\n\r\f\v,()"\\]*)' AS field,
           '^Attempt to change a closed order \(' || repeat(field || ',', 4) || field || '\)$' AS shape
    FROM frauds_archive
), unquoted AS (
    SELECT *, list_transform(
               [regexp_extract(action_text, shape, 1), regexp_extract(action_text, shape, 2),
                regexp_extract(action_text, shape, 3), regexp_extract(action_text, shape, 4),
                regexp_extract(action_text, shape, 5)],
               lambda x: if(x[1] = '"', replace(replace(x[2:-2], '""', '"'), '\\', '\'), nullif(x, ''))) AS f
    FROM matched
), judged AS (
    SELECT *,
           CASE WHEN NOT coalesce(starts_with(action_text, 'Attempt to change a closed order '), false)
                THEN 'other_text'
                WHEN NOT regexp_matches(action_text, shape) THEN 'malformed'
                WHEN list_bool_or(list_transform([f[1], f[2], f[4]], lambda x:
                         x IS NOT NULL AND (NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)))
                     OR NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                     OR starts_with(f[3], '0000')
                     OR (f[3] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMP) IS NULL)
                THEN 'unreadable'
                ELSE 'parsed' END AS verdict,
           if(verdict = 'parsed', f, NULL) AS shown
    FROM unquoted
)
SELECT fraud_id, fraud_user, date_action, verdict,
       CAST(shown[1] AS BIGINT) AS order_id, CAST(shown[2] AS BIGINT) AS waiter,
       CAST(shown[3] AS TIMESTAMP) AS order_date, CAST(shown[4] AS BIGINT) AS discount, shown[5] AS status
FROM judged
