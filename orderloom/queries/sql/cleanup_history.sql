SELECT ($as_of - INTERVAL 12 MONTH)::DATE AS cutoff,
    count(*) FILTER (NOT kept) AS deleted_rows,
    count(*) FILTER (kept) AS kept_rows,
    min(snapshot_date) FILTER (kept) AS oldest_snapshot,
    max(snapshot_date) FILTER (kept) AS newest_snapshot
FROM (SELECT snapshot_date, snapshot_date >= $as_of - INTERVAL 12 MONTH AS kept FROM {{warehouse_history}})
