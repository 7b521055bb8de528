SELECT provider_id, company_name, sorting_category,
    coalesce(b.batches, 0) AS batches,
    coalesce(b.announced, 0)::BIGINT AS announced_orders,
    greatest(l.balance, 0)::BIGINT AS open_capture,
    coalesce(v.orders, 0) AS valid_orders,
    coalesce(v.net, 0)::DECIMAL(28, 2) AS valid_net,
    coalesce(e.orders, 0) AS expiring_30_days,
    coalesce(i.gross, 0)::DECIMAL(28, 2) AS invoiced_gross
FROM {{dim_provider}}
LEFT JOIN (
    SELECT provider_id, count(*) AS batches, sum(count_orders) AS announced
    FROM {{fact_order_intake}} GROUP BY ALL) b USING (provider_id)
LEFT JOIN (
    SELECT provider_id, sum(manual_capture - returned - fertig) AS balance
    FROM {{batch_capture_ledger}} WHERE invoice_print_date >= $as_of GROUP BY ALL) l USING (provider_id)
LEFT JOIN (
    SELECT f.provider_id, count(*) AS orders, sum(net_amount) AS net
    FROM {{fact_order}} f JOIN order_doc USING (order_id)
    WHERE is_gueltiges_order = 1 GROUP BY ALL) v USING (provider_id)
LEFT JOIN (
    SELECT provider_id, count(*) AS orders
    FROM {{fact_expiry_calculation}} WHERE days_until_expiry BETWEEN 0 AND 30 GROUP BY ALL) e USING (provider_id)
LEFT JOIN (
    SELECT provider_id, sum(gross_amount) AS gross
    FROM {{fact_invoice_provider}} GROUP BY ALL) i USING (provider_id)
