WITH days AS (FROM {{dim_working_days}}),
steps AS (
    SELECT unnest(['created', 'scanned', 'captured', 'due']) AS step,
        unnest([erstellt_am, scan_date, capture_date, payout_date])::DATE AS dated
    FROM order_doc
    WHERE provider_id > 0 AND deleted = 0
),
booked AS (
    SELECT step, datum
    FROM steps ASOF JOIN days ON dated <= datum
    WHERE year(dated) >= year($as_of) - 5
)
SELECT days.*,
    count(*) FILTER (step = 'created') AS created_orders,
    count(*) FILTER (step = 'scanned') AS scanned_orders,
    count(*) FILTER (step = 'captured') AS captured_orders,
    count(*) FILTER (step = 'due') AS due_orders
FROM days LEFT JOIN booked USING (datum)
GROUP BY ALL
