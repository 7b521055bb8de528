WITH v AS (FROM {{kpi_values}} WHERE origin = 'warehouse')
SELECT v.snapshot_date, v.kpi, v.value,
    (v.value - max(week.value) FILTER (week.snapshot_date = v.snapshot_date - 1))::DECIMAL(28, 2) AS delta,
    avg(week.value) AS mean_7_days,
    dense_rank() OVER (ORDER BY v.snapshot_date DESC)::INT AS recency
FROM v JOIN v week ON week.kpi = v.kpi AND week.snapshot_date BETWEEN v.snapshot_date - 6 AND v.snapshot_date
GROUP BY v.snapshot_date, v.kpi, v.value
