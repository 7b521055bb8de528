WITH merged AS (FROM {{stream_order_sync}})
FROM (WITH order_doc AS (FROM merged) FROM {{history_with_snapshot}})
WHERE snapshot_date >= $as_of - INTERVAL 12 MONTH
