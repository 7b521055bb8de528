SELECT origin, snapshot_date,
    unnest(['e1', 'e2', 's1', 's2', 's3', 'd0', 'd1', 'd2', 'd3', 'd4', 'c1', 'c2']) AS kpi,
    unnest([e1, e2, s1, s2, s3, d0, d1, d2, d3, d4, c1, c2])::DECIMAL(28, 2) AS value
FROM kpi_historie
