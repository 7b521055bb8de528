WITH days AS (FROM {{dim_working_days}}),
slots AS (
    SELECT provider_id, invoice_print_date, sum(manual_capture) - max(returned) AS expected,
        max(gescans) AS scanned, max(fertig) AS finished
    FROM {{batch_capture_ledger}}
    WHERE manual_capture > 0
    GROUP BY ALL
),
pace AS (
    SELECT stage, count(*) / 20 AS per_day
    FROM (
        SELECT unnest(['scan', 'capture']) AS stage, unnest([
            CASE WHEN import_type IN (0, 1) THEN scan_date END,
            CASE WHEN in_progress = 0 AND coalesce(correction_id, 0) = 0 AND 1 IS DISTINCT FROM if(
                counterparty_id
                    = (SELECT min(counterparty_id) FROM counterparty WHERE account_class = 'retail'),
                invoice_customer_id, invoice_insurer_id) THEN capture_date END
        ])::DATE AS done
        FROM order_doc JOIN slots USING (provider_id)
        WHERE payout_date = invoice_print_date AND deleted = 0
    )
    WHERE done < $as_of
        AND done >= (SELECT datum FROM days WHERE working_days_relative_to_today = -20)
    GROUP BY stage
),
queues AS (
    SELECT invoice_print_date, stage, sum(greatest(expected - done, 0))::BIGINT AS open_orders
    FROM (
        SELECT *, unnest(['scan', 'capture']) AS stage, unnest([scanned, finished]) AS done
        FROM slots
    )
    WHERE invoice_print_date >= $as_of
    GROUP BY ALL
)
SELECT invoice_print_date, stage, open_orders, coalesce(per_day, 0) AS orders_per_day,
    working_days_left, orders_due,
    greatest(orders_due - orders_per_day * working_days_left, 0) AS shortfall
FROM (
    SELECT *,
        (SELECT count(*) FROM days WHERE datum BETWEEN $as_of AND invoice_print_date)::INT
            AS working_days_left,
        sum(open_orders) OVER (PARTITION BY stage ORDER BY invoice_print_date)::BIGINT AS orders_due
    FROM queues
)
LEFT JOIN pace USING (stage)
