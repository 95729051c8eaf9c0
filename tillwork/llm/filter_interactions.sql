WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, quality, toxic,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents LEFT JOIN labels USING (doc_id)
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM docs
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS letter, failed, quality, toxic,
           contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) AS steps (step)
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost,
       (sum(count(*) FILTER (NOT gone AND fails)) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
