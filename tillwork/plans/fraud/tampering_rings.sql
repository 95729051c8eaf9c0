WITH RECURSIVE links AS (
    SELECT actor, stored_waiter AS waiter
    FROM ${edits_of_billed_orders}
    GROUP BY ALL
    HAVING count(DISTINCT order_id) > 1
), reached (waiter, actor) AS (
    SELECT waiter, actor FROM links
    UNION
    SELECT r.waiter, hops.far
    FROM reached r
    JOIN (SELECT DISTINCT a.actor AS near, b.actor AS far FROM links a JOIN links b USING (waiter)) hops
        ON hops.near = r.actor
)
SELECT r.waiter, min(l.waiter) AS ring_id, count(DISTINCT l.waiter) AS waiter_count,
       count(DISTINCT actor) AS actor_count, count(*) AS link_count
FROM reached r JOIN links l USING (actor)
GROUP BY r.waiter
