WITH RECURSIVE payers AS (
    SELECT DISTINCT order_id, user_id FROM silver_payments WHERE order_id <> '' AND user_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM payers AS a JOIN payers AS b USING (order_id)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable AS r JOIN links AS l ON l.user_id = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
HAVING count(*) > 1
