SELECT line_id, host, log_name, array_to_string(list_transform(string_split(text, chr(10)), lambda line: line
    .regexp_replace('(?i)(password|passwd|secret|token|api[-_]?key)[[:space:]]*[:=][[:space:]]*'
        || '("[^"]*"|''[^'']*[[:space:];,")][^'']*''|[^[:space:];,")]*)', '\1=[REDACTED]', 'g')
    .regexp_replace('(PGPASSFILE|PGSERVICEFILE|PGSSLKEY)[[:space:]]*=[[:space:]]*[^[:space:]]+',
        '\1=[REDACTED-PATH]', 'g')
    .regexp_replace('([A-Za-z][A-Za-z0-9+.-]*://[^:/?#[:space:]@]+):[^@[:space:]]+@', '\1:[REDACTED]@', 'g')
    .regexp_replace('(?i)(bearer[[:space:]]+)[A-Za-z0-9._~+/=-]{8,}', '\1[REDACTED]', 'g')
    .regexp_replace('eyJ[A-Za-z0-9_-]{6,}\.[A-Za-z0-9._-]{10,}', '[REDACTED-JWT]', 'g')
    .regexp_replace('AKIA[0-9A-Z]{16}', '[REDACTED-AWS-KEY]', 'g')
    .regexp_replace('xox[abprs]-[A-Za-z0-9-]{10,}', '[REDACTED-SLACK-TOKEN]', 'g')
    .regexp_replace('gh[pousr]_[A-Za-z0-9]{20,}', '[REDACTED-GH-TOKEN]', 'g')
    .regexp_replace('-----BEGIN[^-]*PRIVATE KEY-----', '[REDACTED-PRIVATE-KEY-BEGIN]', 'g')
), chr(10)) AS text
FROM host_log
