WITH RECURSIVE mentions AS (
    SELECT a, b
    FROM (SELECT order_id AS a, unnest([correction_id, order_id_deleted]) AS b FROM order_doc)
    WHERE b > 0 AND a <> b AND b IN (SELECT order_id FROM order_doc)
),
links AS (SELECT a, b FROM mentions UNION SELECT b, a FROM mentions),
reach(origin, order_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = order_id WHERE b > origin
)
SELECT order_id, family_id,
    count(*) OVER family AS family_size,
    count(*) FILTER (deleted = 0) OVER family AS live_versions,
    max(order_id) FILTER (deleted = 0) OVER family AS latest_live_id
FROM (SELECT order_id, min(origin) AS family_id FROM reach GROUP BY order_id)
JOIN order_doc USING (order_id)
WINDOW family AS (PARTITION BY family_id)
