WITH reports AS (
    SELECT host, ts, count(DISTINCT line_id) AS lines,
        coalesce(epoch(ts - lag(ts) OVER (PARTITION BY host ORDER BY ts)) > 1350, true) AS is_first
    FROM {{load_metric_logs}}
    WHERE metric = 'PG_STATUS' AND raw = 'DOWN'
    GROUP BY host, ts
)
SELECT host, min(ts) AS first_report, max(ts) AS last_report, sum(lines)::BIGINT AS reports,
    epoch(last_report - first_report) / 60 + 15 AS minutes_down
FROM (SELECT *, count_if(is_first) OVER (PARTITION BY host ORDER BY ts) AS outage FROM reports)
GROUP BY host, outage
