SELECT
    order_intakeid, intake_date, provider_id, customer_no, company_name, count_orders, is_sentinel,
    service_type_id, sorting_category,
    if(sorting_category = 'Manual' AND NOT electronic, count_orders, 0) AS count_zu_sorting,
    CASE sorting_category
        WHEN 'Automatic' THEN 'Automatischer ServiceType'
        WHEN 'SourceSystem' THEN 'Hat SourceSystem'
        WHEN 'Manual' THEN if(electronic, 'Bereits elektronisch', 'Manuell sorting')
        ELSE sorting_category
    END AS sortier_grund
FROM (
    SELECT b.*, EXISTS (
        FROM {{fact_order}} o
        WHERE o.provider_id = b.provider_id AND o.payout_date = b.invoice_print_date
            AND import_type IN (1, 2) AND is_gueltiges_order = 1
    ) AS electronic
    FROM {{fact_order_intake}} b
)
JOIN {{dim_provider}} USING (provider_id)
WHERE intake_date >= $as_of - INTERVAL 3 MONTH
