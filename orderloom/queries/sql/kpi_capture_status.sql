SELECT
    invoice_print_date,
    min(intake_date) AS from_date,
    nullif(max(intake_date), min(intake_date)) AS to_date,
    sum(count_orders)::BIGINT AS eingang,
    sum(count_orders * is_sentinel)::BIGINT AS of_which_sentinel,
    sum(l.manual_capture)::BIGINT AS manual_capture,
    sum(l.fertig)::BIGINT AS fertig,
    sum(l.returned)::BIGINT AS returned,
    sum(l.manual_capture - l.returned - l.fertig)::BIGINT AS rest,
    sum(l.manual_capture - l.returned - l.gescans)::BIGINT AS pending_scan,
    coalesce(min(working_days_relative_to_today), 999 * sign(invoice_print_date - $as_of)::INT, 999)
        AS working_days_relative
FROM {{batch_capture_ledger}} l
LEFT JOIN {{dim_working_days}} w ON w.datum = l.invoice_print_date
GROUP BY invoice_print_date
