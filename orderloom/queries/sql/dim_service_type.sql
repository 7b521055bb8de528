SELECT DISTINCT
    service_type_id,
    service_type_id AS nummer,
    if(nummer IN (10, 20, 30, 40), 'Category', 'ServiceType ') || nummer AS label,
    if(nummer IN (10, 20, 30, 40), 'Automatic', 'Manual') AS verarbeitungsart
FROM provider
WHERE service_type_id IS NOT NULL
