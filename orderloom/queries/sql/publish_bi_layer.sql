SELECT object_name, if(row_count IS NULL, 'function', 'view') AS kind, row_count,
    coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'history_trends' AS object_name, count(*) AS row_count, sum(value) AS total
    FROM {{history_trends}}
    UNION ALL SELECT 'dashboard_status', count(*), sum(s3)::BIGINT FROM {{dashboard_status}}
    UNION ALL SELECT 'provider_scorecard', count(*), sum(valid_net) FROM {{provider_scorecard}}
    UNION ALL SELECT 'dim_service_type', count(*), sum(nummer)::BIGINT FROM {{dim_service_type}}
    UNION ALL SELECT 'dashboard_live', count(*), sum(s3_gesamt)::BIGINT FROM {{kpi_dashboard}}
    UNION ALL SELECT 'fn_easter_sunday', NULL, strftime(easter, '%Y%m%d')::BIGINT
    FROM {{easter_dates}} WHERE jahr = year($as_of)
    UNION ALL SELECT 'fn_working_days_between', NULL, sum(working_days)::BIGINT
    FROM {{working_days_between}}
)
