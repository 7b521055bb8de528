WITH stored AS (FROM {{warehouse_history}}), legacy AS (FROM kpi_historie WHERE origin = 'legacy')
SELECT *, if(snapshot_date IN (SELECT snapshot_date FROM legacy), 'conflict', 'kept') AS outcome FROM stored
UNION ALL BY NAME
SELECT * EXCLUDE (origin, erstellt_am, aktualisiert_am),
    $as_of + TIME '06:00' AS erstellt_am, $as_of + TIME '06:00' AS aktualisiert_am, 'imported' AS outcome
FROM legacy ANTI JOIN stored USING (snapshot_date)
