SELECT * EXCLUDE (database_flag, overall), database_flag, overall
FROM (
    SELECT *,
        CASE WHEN max_cpu > 85 THEN 'red' WHEN max_cpu > 80 THEN 'yellow' WHEN max_cpu <= 80 THEN 'green' END
            AS cpu_flag,
        CASE WHEN max_memory > 95 THEN 'red' WHEN max_memory > 85 THEN 'yellow' WHEN max_memory <= 85 THEN 'green' END
            AS memory_flag,
        CASE WHEN min_cache_hit < 95 THEN 'red' WHEN min_cache_hit < 99 THEN 'yellow'
            WHEN min_cache_hit >= 99 THEN 'green' END AS cache_flag,
        CASE WHEN 'red' IN (cpu_flag, memory_flag, cache_flag, database_flag) THEN 'red'
            WHEN 'yellow' IN (cpu_flag, memory_flag, cache_flag) THEN 'yellow' ELSE 'green' END AS overall
    FROM (
        SELECT host, ts::DATE AS datum, count(DISTINCT line_id) AS samples,
            max(value) FILTER (metric = 'CPU_LOAD') AS max_cpu,
            max(value) FILTER (metric = 'MEM_USAGE') AS max_memory,
            min(value) FILTER (metric = 'PG_CACHE_HIT') AS min_cache_hit,
            if(bool_or(metric = 'PG_STATUS' AND raw = 'DOWN'), 'red', 'green') AS database_flag
        FROM {{load_metric_logs}}
        GROUP BY host, datum
    )
)
