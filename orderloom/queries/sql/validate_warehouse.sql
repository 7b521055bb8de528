WITH calendar AS (FROM {{dim_working_days}} WHERE jahr = year($as_of)),
dashboard AS (FROM {{kpi_dashboard}}),
history AS (FROM {{warehouse_history}})
SELECT check_name, observed::BIGINT AS observed, status
FROM (
    SELECT 'easter_sunday' AS check_name, strftime(easter, '%Y%m%d')::BIGINT AS observed, 'OK' AS status
    FROM {{easter_dates}} WHERE jahr = year($as_of)
    UNION ALL SELECT 'working_days_january', count(*), if(count(*) BETWEEN 20 AND 23, 'OK', 'FEHLER')
    FROM calendar WHERE monat = 1 AND tag > 1
    UNION ALL SELECT 'working_days_year', count(*), if(count(*) BETWEEN 250 AND 252, 'OK', 'WARNUNG') FROM calendar
    UNION ALL SELECT 'expiry_rows', count(*), if(count(*) > 0, 'OK', 'WARNUNG') FROM {{fact_expiry_calculation}}
    UNION ALL SELECT 'dashboard_date', strftime(datum, '%Y%m%d')::BIGINT, if(datum = $as_of, 'OK', 'WARNUNG')
    FROM dashboard
    UNION ALL SELECT 'e1_range', e1_last_working_day, if(e1_last_working_day BETWEEN 0 AND 10000, 'PASS', 'FAIL')
    FROM dashboard
    UNION ALL SELECT 's3_range', s3_gesamt, if(s3_gesamt BETWEEN 0 AND 50000, 'PASS', 'FAIL') FROM dashboard
    UNION ALL SELECT 'history_rows', count(*), if(count(*) > 0, 'OK', 'INFO') FROM history
    UNION ALL SELECT 'history_first', strftime(min(snapshot_date), '%Y%m%d')::BIGINT, if(count(*) > 0, 'OK', 'INFO')
    FROM history
    UNION ALL SELECT 'history_last', strftime(max(snapshot_date), '%Y%m%d')::BIGINT, if(count(*) > 0, 'OK', 'INFO')
    FROM history
)
