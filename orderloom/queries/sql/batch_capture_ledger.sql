WITH orders AS (
    SELECT *,
        coalesce(correction_id, 0) = 0 AS original,
        if(counterparty_id = (SELECT min(counterparty_id) FROM counterparty WHERE account_class = 'retail'),
            invoice_customer_id, invoice_insurer_id) IS DISTINCT FROM 1 AS billable
    FROM order_doc
)
SELECT
    b.order_intakeid, b.provider_id, b.intake_date, b.invoice_print_date, b.count_orders, p.is_sentinel,
    if(p.sorting_category = 'Manual'
        AND count(*) FILTER (original AND billable AND deleted = 0 AND import_type IN (1, 2)) = 0,
        b.count_orders, 0) AS manual_capture,
    count(*) FILTER (original AND billable AND deleted = 0 AND in_progress = 0) AS fertig,
    count(*) FILTER (original AND deleted = 1) AS returned,
    count(*) FILTER (deleted = 0 AND import_type IN (0, 1)) AS gescans
FROM {{fact_order_intake}} b
JOIN {{dim_provider}} p ON p.provider_id = b.provider_id
LEFT JOIN orders o ON o.provider_id = b.provider_id AND o.payout_date = b.invoice_print_date::TIMESTAMP
WHERE b.invoice_print_date_fehlerhaft = 0
GROUP BY 1, 2, 3, 4, 5, 6, p.sorting_category
