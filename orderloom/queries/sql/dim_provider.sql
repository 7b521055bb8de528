SELECT
    provider_id, customer_no, company_name, contact_person, service_type_id,
    if(service_type_id IN (10, 20, 30, 40), 'Category' || service_type_id,
        'Other (ID: ' || service_type_id || ')') AS service_type_label,
    coalesce(source_system_id, 0) AS source_system_id,
    if(source_system_id > 0, 1, 0) AS has_source_system,
    do_not_capture_flag,
    if(list_contains(provider_group_ids, 1) OR list_contains(provider_group_ids, 2), 1, 0) AS is_sentinel,
    CASE
        WHEN service_type_id IN (10, 20, 30, 40) THEN 'Automatic'
        WHEN is_sentinel = 1 THEN 'Sentinel'
        WHEN has_source_system = 1 THEN 'SourceSystem'
        WHEN do_not_capture_flag = 1 THEN 'DoNotCapture'
        ELSE 'Manual'
    END AS sorting_category,
    (sorting_category = 'Manual')::INT AS must_be_manually_sorted,
    $as_of + TIME '06:00' AS last_update
FROM provider
