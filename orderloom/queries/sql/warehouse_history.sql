SELECT snapshot_date, e1, e2, s1, s2, s3, d0, d1, d2, d3, d4, c1, c2, estimated_gross_sum,
    working_days_to_month_end, expiringe_vo_gesamt, erstellt_am, aktualisiert_am
FROM kpi_historie
WHERE origin = 'warehouse'
