SELECT
    $as_of AS datum,
    ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow($as_of)]
        AS wochentag,
    strftime($as_of, '%d.%m.%Y') AS date_formatiert,
    e1_vorheriger_tag AS e1_last_working_day,
    e2_letzte_3_tage AS e2_letzte_3_working_days,
    s1_naechste_3_tage, s2_naechste_6_tage, s3_gesamt,
    d0_heute, d1_naechste_3_tage, d2_naechste_6_tage, d3_gesamt, estimated_gross_sum,
    working_days_to_month_end, expiringe_vo_gesamt, d4_expiringe_vo_ohne_kr,
    coalesce(c1_nettosumme_unbestaetigte_kr, 0)::DECIMAL(28, 2) AS c1_nettosumme_unbestaetigte_kr,
    c2_count_unbestaetigte_kr,
    $as_of + TIME '06:00' AS last_update
FROM (FROM {{kpi_order_intake}} WHERE working_days_relative_to_today = -1)
POSITIONAL JOIN {{kpi_scanning}}
POSITIONAL JOIN {{kpi_capture}}
POSITIONAL JOIN {{kpi_expiry}}
POSITIONAL JOIN {{kpi_controlling}}
