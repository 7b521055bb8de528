SELECT
    order_intakeid, provider_id, count_orders,
    if(intake_ok, b.intake_date::DATE, NULL) AS intake_date,
    if(due_ok, b.invoice_print_date::DATE, NULL) AS invoice_print_date,
    if(NOT intake_ok, 19000101, strftime(b.intake_date, '%Y%m%d')::INT) AS intake_date_key,
    if(NOT due_ok, 19000101, strftime(b.invoice_print_date, '%Y%m%d')::INT) AS invoice_print_date_key,
    if(NOT intake_ok, 1, 0) AS intake_date_fehlerhaft,
    if(NOT due_ok, 1, 0) AS invoice_print_date_fehlerhaft,
    (b.invoice_print_date::DATE - b.intake_date::DATE)::INT AS tage_zwischen_eingang_und_druck
FROM (
    SELECT *,
        intake_date BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR AS intake_ok,
        invoice_print_date BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR AS due_ok
    FROM order_intake
) b
WHERE count_orders > 0 AND provider_id IS NOT NULL
