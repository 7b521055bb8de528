SELECT order_id, order_number,
    coalesce(
        if(service_type_id IN (10, 20, 30, 40), 'ServiceType ausgeschlossen', NULL),
        if(source_system_id > 0, 'SourceSystem vorhanden', NULL),
        if(import_type IN (1, 2), 'Bereits elektronisch', 'Auto-Processing möglich')) AS auto_processing_status
FROM order_doc JOIN provider USING (provider_id)
WHERE provider_id > 0
