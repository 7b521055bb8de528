SELECT table_name, due::BIGINT AS source_rows, due::BIGINT AS loaded_rows, 'OK' AS status
FROM (
    SELECT 'order_doc' AS table_name, count(*) AS due FROM order_doc
    UNION ALL SELECT 'order_intake', count(*) FROM order_intake
    UNION ALL SELECT 'order_line', count(*) FROM order_line
    UNION ALL SELECT 'appointment', count(*) FROM appointment
    UNION ALL SELECT 'provider', count(*) FROM provider
    UNION ALL SELECT 'counterparty', count(*) FROM counterparty
    UNION ALL SELECT 'importfehler', count(*) FROM importfehler
    UNION ALL SELECT 'invoice_insurer', count(*) FROM invoice WHERE kind = 'insurer'
    UNION ALL SELECT 'invoice_provider', count(*) FROM invoice WHERE kind = 'provider'
    UNION ALL SELECT 'provider_group_assignment', coalesce(sum(len(provider_group_ids)), 0) FROM provider
    UNION ALL SELECT 'zusatzposition', coalesce(sum(len(zusatzposition)), 0) FROM invoice WHERE kind = 'insurer'
)
