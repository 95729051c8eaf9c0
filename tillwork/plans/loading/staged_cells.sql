-- One row per well-formed staged row and column of its table; content is the converted literal as text.
WITH declared AS ${declared_columns},
cells AS (
    SELECT s.row_no, s.batch_id, s.received_at, d.*,
           list_contains(s.cols, d.column_name) AS given,
           s.vals[list_position(s.cols, d.column_name)] AS literal,
           trim(literal, ' ') AS bare
    FROM (SELECT DISTINCT * FROM staged_rows) s
    JOIN declared d ON d.table_name = s.target_table
    WHERE len(s.cols) = len(s.vals)
    QUALIFY count(*) FILTER (list_contains(s.cols, d.column_name)) OVER (PARTITION BY s.row_no) = len(s.cols)
)
SELECT *,
       CASE WHEN kind = 'text' THEN literal
            WHEN kind = 'time' THEN
                CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                          AND bare NOT LIKE '0000%'
                     THEN CAST(try_strptime(bare, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS VARCHAR) END
            WHEN NOT regexp_full_match(bare, if(kind IN ('id', 'count'), '[+-]?\d+', '[+-]?\d+(\.\d+)?')) THEN NULL
            WHEN kind = 'id' THEN CAST(TRY_CAST(bare AS BIGINT) AS VARCHAR)
            WHEN kind = 'count' THEN CAST(TRY_CAST(bare AS INTEGER) AS VARCHAR)
            WHEN kind = 'price' THEN CAST(TRY_CAST(bare AS DECIMAL(12, 2)) AS VARCHAR)
            WHEN kind = 'rate' THEN CAST(TRY_CAST(bare AS DECIMAL(5, 4)) AS VARCHAR)
            WHEN kind = 'amount' THEN CAST(TRY_CAST(bare AS DECIMAL(28, 6)) AS VARCHAR) END AS content
FROM cells
