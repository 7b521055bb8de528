WITH RECURSIVE descendants(order_id, root, depth, resolved) AS (
    SELECT o.order_id, o.correction_id, 1, parent.order_id IS NOT NULL
    FROM order_doc o LEFT JOIN order_doc parent ON parent.order_id = o.correction_id
    WHERE o.correction_id > 0 AND coalesce(parent.correction_id, 0) <= 0
    UNION ALL
    SELECT o.order_id, d.root, d.depth + 1, d.resolved
    FROM descendants d JOIN order_doc o ON o.correction_id = d.order_id
    WHERE o.correction_id > 0
)
SELECT order_id, correction_id,
    CASE resolved WHEN true THEN 'resolved' WHEN false THEN 'dangling' ELSE 'cycle' END AS outcome,
    if(resolved, root, NULL) AS root_order_id,
    if(resolved, depth, NULL) AS depth
FROM order_doc LEFT JOIN descendants USING (order_id)
WHERE correction_id > 0
