SELECT object_name, split_part(object_name, '_', 1) AS layer, row_count
FROM (
    SELECT 'dim_working_days' AS object_name, count(*) AS row_count FROM {{dim_working_days}}
    UNION ALL SELECT 'dim_provider', count(*) FROM {{dim_provider}}
    UNION ALL SELECT 'dim_invoice_insurer', count(*) FROM {{dim_invoice_insurer}}
    UNION ALL SELECT 'fact_order_intake', count(*) FROM {{fact_order_intake}}
    UNION ALL SELECT 'fact_order', count(*) FROM {{fact_order}}
    UNION ALL SELECT 'fact_invoice_provider', count(*) FROM {{fact_invoice_provider}}
    UNION ALL SELECT 'fact_expiry', count(*) FROM {{fact_expiry_calculation}}
    UNION ALL SELECT 'kpi_order_sorting', count(*) FROM {{kpi_order_sorting}}
    UNION ALL SELECT 'kpi_order_sorting_basis', count(*) FROM {{kpi_order_sorting_basis}}
    UNION ALL SELECT 'kpi_order_intake', count(*) FROM {{kpi_order_intake}}
    UNION ALL SELECT 'kpi_capture_status', count(*) FROM {{kpi_capture_status}}
    UNION ALL SELECT 'kpi_scanning', count(*) FROM {{kpi_scanning}}
    UNION ALL SELECT 'kpi_capture', count(*) FROM {{kpi_capture}}
    UNION ALL SELECT 'kpi_expiry', count(*) FROM {{kpi_expiry}}
    UNION ALL SELECT 'kpi_expiry_detail', count(*) FROM {{kpi_expiry_detail}}
    UNION ALL SELECT 'kpi_controlling', count(*) FROM {{kpi_controlling}}
    UNION ALL SELECT 'kpi_dashboard', count(*) FROM {{kpi_dashboard}}
)
