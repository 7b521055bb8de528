SELECT
    provider_id, customer_no, company_name, expiry_status,
    count(*) AS count_orders,
    min(days_until_expiry) AS min_days_until_expiry,
    max(days_until_expiry) AS max_days_until_expiry,
    count(*) FILTER (ohne_insurer_invoice = 1) AS without_insurer_invoice_count,
    string_agg(order_id::VARCHAR, ', ' ORDER BY days_until_expiry, order_id)
        FILTER (days_until_expiry <= 10) AS kritische_order_ids
FROM {{fact_expiry_calculation}} JOIN provider USING (provider_id)
WHERE days_until_expiry BETWEEN 0 AND 30
GROUP BY ALL
