SELECT counterparty_id, altersgruppe, count(*) AS count_invoices,
    sum(coalesce(net_amount, 0))::DECIMAL(28, 2) AS net_sum, max(days_old) AS max_days_old
FROM {{unconfirmed_invoices}}
GROUP BY ALL
