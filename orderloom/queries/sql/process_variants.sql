WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS position,
        unnest(['created', 'scanned', 'captured', 'due']) AS step,
        unnest([erstellt_am, scan_date, capture_date, payout_date]) AS moment
    FROM order_doc
    WHERE provider_id > 0 AND deleted = 0
),
paths AS (
    SELECT string_agg(step, '>' ORDER BY moment::DATE, position) AS variant,
        max(moment)::DATE - min(moment)::DATE AS span
    FROM steps
    WHERE moment BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR
    GROUP BY order_id
)
SELECT variant, count(*) AS count_orders, count(*) / (SELECT count(*) FROM paths) AS share,
    avg(span) AS mean_span_days
FROM paths
GROUP BY variant
