WITH spans AS (
    SELECT import_type,
        unnest(['create_to_scan', 'scan_to_capture', 'create_to_capture']) AS stage,
        unnest([erstellt_am, scan_date, erstellt_am]) AS started,
        unnest([scan_date, capture_date, capture_date]) AS ended
    FROM order_doc
    WHERE provider_id > 0 AND deleted = 0
),
durations AS (
    SELECT import_type, stage,
        (SELECT count(*) FROM {{dim_working_days}} WHERE datum > started::DATE AND datum <= ended::DATE)::INT AS days
    FROM spans
    WHERE started >= '2000-01-01' AND ended >= started AND ended <= $as_of + INTERVAL 1 YEAR
)
SELECT import_type, stage, count(*) AS count_orders, avg(days) AS mean_days,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days))[(95 * count(*) + 99) // 100] AS p95_days,
    max(days) AS max_days
FROM durations
GROUP BY import_type, stage
