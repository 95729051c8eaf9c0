WITH sellers AS (SELECT meal_id, sum(gross) AS gross FROM ${sold_lines} GROUP BY ALL HAVING sum(gross) > 0)
SELECT meal_id, gross, CAST(better AS DOUBLE) / overall AS share_before,
       CASE WHEN better < 0.80 * overall THEN 'A' WHEN better < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(gross) OVER () AS overall,
           (SELECT coalesce(sum(b.gross), 0) FROM sellers b WHERE b.gross > s.gross) AS better
    FROM sellers s
)
