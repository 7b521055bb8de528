WITH waits AS (
    SELECT erstellt_am::DATE AS created,
        unnest(['scan', 'capture']) AS stage, unnest([scan_date, capture_date])::DATE AS ended
    FROM order_doc
    WHERE provider_id > 0 AND deleted = 0
)
SELECT s.stage, datum,
    (SELECT count(*) FROM waits w
     WHERE w.stage = s.stage AND created <= datum AND (ended IS NULL OR ended > datum)) AS open_orders,
    (SELECT count(*) FROM waits w
     WHERE w.stage = s.stage AND created <= datum - 2 AND (ended IS NULL OR ended > datum)) AS aged_orders
FROM {{dim_working_days}}, (VALUES ('scan'), ('capture')) s(stage)
WHERE datum <= $as_of
