WITH reference_values AS (
    SELECT 'order_doc.provider_id' AS name, provider_id AS id, 'provider' AS parent FROM order_doc
    UNION ALL SELECT 'order_intake.provider_id', provider_id, 'provider' FROM order_intake
    UNION ALL SELECT 'order_doc.counterparty_id', counterparty_id, 'counterparty' FROM order_doc
    UNION ALL SELECT 'order_doc.invoice_insurer_id', invoice_insurer_id, 'insurer invoice' FROM order_doc
    UNION ALL SELECT 'order_doc.invoice_provider_id', invoice_provider_id, 'provider invoice' FROM order_doc
    UNION ALL SELECT 'order_line.order_id', order_id, 'order' FROM order_line
    UNION ALL SELECT 'importfehler.order_id', order_id, 'order' FROM importfehler
    UNION ALL SELECT 'appointment.order_line_id', order_line_id, 'line' FROM appointment
),
parents AS (
    SELECT 'provider' AS parent, provider_id AS id FROM provider
    UNION ALL SELECT 'counterparty', counterparty_id FROM counterparty
    UNION ALL SELECT kind || ' invoice', invoice_id FROM invoice
    UNION ALL SELECT 'order', order_id FROM order_doc
    UNION ALL SELECT 'line', order_line_id FROM order_line
),
date_values AS (
    SELECT 'order_doc.payout_date' AS name, payout_date AS moment FROM order_doc
    UNION ALL SELECT 'order_doc.capture_date', capture_date FROM order_doc
    UNION ALL SELECT 'order_intake.intake_date', intake_date FROM order_intake
    UNION ALL SELECT 'order_intake.invoice_print_date', invoice_print_date FROM order_intake
    UNION ALL SELECT 'appointment.datum', datum FROM appointment
),
findings AS (
    SELECT name, v.id IS NULL AS missing, v.id IS NOT NULL AND p.id IS NULL AS bad
    FROM reference_values v LEFT JOIN parents p ON p.parent = v.parent AND p.id = v.id
    UNION ALL
    SELECT name, moment IS NULL, moment NOT BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR FROM date_values
)
SELECT name AS checked_column, if(name LIKE '%id', 'reference', 'date') AS check_type,
    count(missing) AS total_rows, count(*) FILTER (missing) AS null_rows, count(*) FILTER (bad) AS bad_rows,
    if(bad_rows = 0, 'OK', 'WARNUNG') AS status
FROM unnest([
    'order_doc.provider_id', 'order_intake.provider_id', 'order_doc.counterparty_id',
    'order_doc.invoice_insurer_id', 'order_doc.invoice_provider_id', 'order_line.order_id',
    'importfehler.order_id', 'appointment.order_line_id', 'order_doc.payout_date', 'order_doc.capture_date',
    'order_intake.intake_date', 'order_intake.invoice_print_date', 'appointment.datum']) checks(name)
LEFT JOIN findings USING (name)
GROUP BY name
