FROM (
    SELECT DISTINCT line_id, host, log_name, text, try_cast(text[2:20] AS TIMESTAMP) AS ts
    FROM host_log
    WHERE host IS NOT NULL AND text NOT LIKE '[0000%'
        AND regexp_matches(text, '^\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\] ')
)
WHERE ts IS NOT NULL
