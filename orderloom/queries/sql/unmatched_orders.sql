WITH batches AS (FROM {{batch_capture_ledger}})
SELECT order_id, provider_id, payout_date, net_amount,
    CASE
        WHEN NOT EXISTS (FROM provider p WHERE p.provider_id = o.provider_id)
            THEN 'unknown_provider'
        WHEN payout_date IS NULL THEN 'no_due_date'
        WHEN payout_date NOT BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR
            THEN 'implausible_due_date'
        WHEN EXISTS (
            FROM batches b
            WHERE b.provider_id = o.provider_id AND invoice_print_date = payout_date::DATE
        ) THEN 'time_of_day'
        ELSE 'no_batch'
    END AS reason
FROM order_doc o
WHERE deleted = 0 AND NOT EXISTS (
    FROM batches b WHERE b.provider_id = o.provider_id AND invoice_print_date = payout_date)
