SELECT
    sum(net_amount)::DECIMAL(28, 2) AS c1_nettosumme_unbestaetigte_kr,
    count(*) AS c2_count_unbestaetigte_kr,
    count(*) AS count_unbestaetigte_kr,
    sum(if(altersgruppe = '0-14 Tage', net_amount, 0))::DECIMAL(28, 2) AS summe_0_14_tage,
    sum(if(altersgruppe = '15-30 Tage', net_amount, 0))::DECIMAL(28, 2) AS summe_15_30_tage,
    sum(if(altersgruppe = '31-60 Tage', net_amount, 0))::DECIMAL(28, 2) AS summe_31_60_tage,
    sum(if(altersgruppe = '61-90 Tage', net_amount, 0))::DECIMAL(28, 2) AS summe_61_90_tage,
    sum(if(altersgruppe = 'Ueber 90 Tage', net_amount, 0))::DECIMAL(28, 2) AS summe_ueber_90_tage,
    count(*) FILTER (altersgruppe = '0-14 Tage') AS count_0_14_tage,
    count(*) FILTER (altersgruppe = '15-30 Tage') AS count_15_30_tage,
    count(*) FILTER (altersgruppe = '31-60 Tage') AS count_31_60_tage,
    count(*) FILTER (altersgruppe = '61-90 Tage') AS count_61_90_tage,
    count(*) FILTER (altersgruppe = 'Ueber 90 Tage') AS count_ueber_90_tage,
    avg(net_amount) AS durchschnitt_pro_invoice,
    avg(days_old) AS durchschnittliches_alter,
    min(invoice_date) AS aelteste_invoice,
    max(invoice_date) AS neueste_invoice
FROM {{unconfirmed_invoices}}
