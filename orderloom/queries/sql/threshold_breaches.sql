SELECT line_id, alert_key, host, ts, metric, value, threshold::DOUBLE AS threshold
FROM (FROM {{load_metric_logs}} QUALIFY pair_no = min(pair_no) OVER (PARTITION BY line_id, metric))
JOIN (VALUES
    ('CPU_LOAD', 'perf_high_cpu', 80),
    ('MEM_USAGE', 'perf_high_memory', 85),
    ('PG_CACHE_HIT', 'low_cache_hit', 95)
) limits(metric, alert_key, threshold) USING (metric)
WHERE if(metric = 'PG_CACHE_HIT', value < limits.threshold, value > limits.threshold)
