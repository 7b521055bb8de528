SELECT m.* EXCLUDE (change_id),
    CASE WHEN m.order_id NOT IN (SELECT order_id FROM order_doc) THEN 'INSERT'
        WHEN change_id IS NULL THEN 'KEEP' ELSE 'UPDATE' END AS sync_action,
    e.expired_at
FROM {{stream_order_sync}} m LEFT JOIN {{expiry_after_export}} e ON e.order_id = m.order_id
