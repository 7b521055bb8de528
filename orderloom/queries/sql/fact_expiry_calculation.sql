SELECT
    order_id, provider_id, customer_id, counterparty_id, invoice_insurer_id, capture_date,
    payout_date, last_service_date, event_count,
    last_service_date + 180 AS expired_at,
    (expired_at - $as_of)::INT AS days_until_expiry,
    CASE
        WHEN days_until_expiry > 60 THEN 'Unkritisch'
        WHEN days_until_expiry > 30 THEN 'Beobachten (<=60 Tage)'
        WHEN days_until_expiry > 20 THEN 'Warnung (<=30 Tage)'
        WHEN days_until_expiry >= 0 THEN 'Kritisch (<=20 Tage)'
        ELSE 'Bereits expired'
    END AS expiry_status,
    deleted, order_id_deleted, exported, correction_id, import_type,
    (invoice_insurer_id IS NULL)::INT AS ohne_insurer_invoice
FROM {{fact_order}}
JOIN {{last_service}} USING (order_id)
LEFT JOIN counterparty USING (counterparty_id)
WHERE is_gueltiges_order = 1 AND exported = 0 AND account_class IS DISTINCT FROM 'retail'
