WITH v AS (FROM {{kpi_values}} WHERE origin = 'warehouse')
SELECT k.kpi, datum, now.value, earlier.value AS previous_value,
    if(earlier.value > 0, (now.value - earlier.value)::DOUBLE / earlier.value::DOUBLE, NULL) AS trend
FROM unnest(['e1', 'e2', 's1', 's2', 's3', 'd0', 'd1', 'd2', 'd3', 'd4', 'c1', 'c2']) k(kpi)
JOIN {{dim_working_days}} ON working_days_relative_to_today = -1
LEFT JOIN v now ON now.kpi = k.kpi AND now.snapshot_date = datum
LEFT JOIN v earlier ON earlier.kpi = k.kpi AND earlier.snapshot_date = datum - 7
