WITH v AS (FROM {{kpi_values}}),
compared AS (
    SELECT snapshot_date, kpi, old.value AS baseline, new.value AS candidate,
        (100 * abs(candidate - baseline))::DOUBLE / nullif(abs(baseline), 0)::DOUBLE AS drift_pct,
        CASE
            WHEN baseline IS NULL OR candidate IS NULL THEN 'MISSING'
            WHEN baseline = 0 THEN if(candidate = 0, 'OK', 'ALERT')
            WHEN 10 * abs(candidate - baseline) > abs(baseline) THEN 'ROLLBACK'
            WHEN 20 * abs(candidate - baseline) > abs(baseline) THEN 'ALERT'
            WHEN 50 * abs(candidate - baseline) > abs(baseline) THEN 'WATCH'
            ELSE 'OK'
        END AS level
    FROM v old JOIN v new USING (snapshot_date, kpi)
    WHERE old.origin = 'legacy' AND new.origin = 'warehouse'
)
SELECT c.*, if(c.level = 'ROLLBACK' AND before.level = 'ROLLBACK', 1, 0) AS sustained
FROM compared c LEFT JOIN compared before ON before.kpi = c.kpi AND before.snapshot_date = c.snapshot_date - 1
