WITH records AS (
    SELECT DISTINCT line_id, host,
        regexp_extract(text, '(?s) ([A-Z]+):  (.*)', ['severity', 'message']) AS parts,
        try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AS TIMESTAMP) AS ts
    FROM host_log
    WHERE log_name = 'server'
),
scrubbed AS (
    WITH host_log AS (SELECT line_id, host, 'server' AS log_name, parts.message AS text FROM records)
    SELECT line_id, text FROM {{credentials_removed}}
)
SELECT parts.severity, regexp_replace(text, '"[^"]*"|''[^'']*''|\w*\d\w*', '?', 'g') AS pattern,
    count(*) AS records, count(DISTINCT host) AS hosts,
    min(ts) FILTER (year(ts) > 0) AS first_seen, max(ts) FILTER (year(ts) > 0) AS last_seen
FROM records JOIN scrubbed USING (line_id)
WHERE parts.severity IN ('WARNING', 'ERROR', 'FATAL', 'PANIC')
GROUP BY ALL
