SELECT DISTINCT line_id, host,
    regexp_extract(text, pattern, 1)::DECIMAL(18, 6) AS duration_ms,
    regexp_extract(text, pattern, 2) AS statement
FROM host_log, (VALUES ('(?s)duration: ([0-9]{1,12}(?:\.[0-9]{1,6})?) ms  statement: (.*)')) p(pattern)
WHERE log_name = 'server' AND regexp_matches(text, pattern)
