SELECT provider_id, company_name,
    count(order_id) AS order_count,
    count(*) FILTER (deleted = 0) AS active_orders,
    count(*) FILTER (deleted = 0 AND scan_date IS NULL) AS not_scanned,
    count(*) FILTER (deleted = 0 AND capture_date IS NULL) AS not_captured
FROM provider LEFT JOIN order_doc USING (provider_id)
GROUP BY ALL
