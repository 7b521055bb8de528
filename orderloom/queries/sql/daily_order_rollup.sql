SELECT erstellt_am::DATE AS datum,
    CASE is_sentinel WHEN 1 THEN 'Sentinel' WHEN 0 THEN 'Standard' ELSE 'Unknown' END AS provider_group,
    count(*) AS count_orders,
    sum(net_amount)::DECIMAL(28, 2) AS gesamtwert,
    avg(bearbeitungszeit_tage) AS avg_bearbeitungszeit
FROM order_doc LEFT JOIN {{dim_provider}} USING (provider_id)
WHERE provider_id > 0
GROUP BY ALL
