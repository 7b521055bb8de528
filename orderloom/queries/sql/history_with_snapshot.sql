WITH stored AS (FROM {{warehouse_history}})
FROM stored WHERE snapshot_date <> $as_of
UNION ALL
SELECT datum, e1_last_working_day::INT, e2_letzte_3_working_days::INT,
    s1_naechste_3_tage::INT, s2_naechste_6_tage::INT, s3_gesamt::INT,
    d0_heute::INT, d1_naechste_3_tage::INT, d2_naechste_6_tage::INT, d3_gesamt::INT,
    d4_expiringe_vo_ohne_kr::INT, c1_nettosumme_unbestaetigte_kr::DECIMAL(18, 2),
    c2_count_unbestaetigte_kr::INT, d.estimated_gross_sum, d.working_days_to_month_end,
    d.expiringe_vo_gesamt::INT, if(snapshot_date IS NULL, last_update, erstellt_am), last_update
FROM {{kpi_dashboard}} d LEFT JOIN stored ON snapshot_date = datum
