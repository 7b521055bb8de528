SELECT if(is_sentinel = 1, 'Sentinel', 'Standard') AS provider_typ, count(*) AS count_orders,
    sum(net_amount)::DECIMAL(28, 2) AS gesamtwert
FROM order_doc JOIN {{dim_provider}} USING (provider_id)
WHERE provider_id > 0
GROUP BY provider_typ
