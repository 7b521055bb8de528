SELECT invoice_print_date, greatest(rest, 0) AS open_orders, mean AS durchschnitt_pro_order,
    open_orders * mean AS estimated_gross_sum
FROM {{kpi_capture_status}}, (
    SELECT coalesce(sum(gross_amount)::DOUBLE / sum(count_orders), 0) AS mean
    FROM {{fact_invoice_provider}} WHERE count_orders > 0)
WHERE invoice_print_date >= $as_of
