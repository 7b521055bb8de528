SELECT order_intakeid, min(order_intakeid) OVER alike AS original_id,
    provider_id, intake_date, invoice_print_date, count_orders, count(*) OVER alike AS entries
FROM {{fact_order_intake}}
WHERE intake_date IS NOT NULL AND invoice_print_date IS NOT NULL
WINDOW alike AS (PARTITION BY provider_id, intake_date, invoice_print_date, count_orders)
QUALIFY order_intakeid <> original_id
