SELECT host, metric, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM {{load_metric_logs}}
WHERE value IS NOT NULL
GROUP BY ALL
