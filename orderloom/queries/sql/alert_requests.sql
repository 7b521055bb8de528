SELECT line_id, host, regexp_extract(text[23:], '^[A-Za-z0-9_.-]*') AS alert_key, ts,
    if(starts_with(alert_key, 'backup_'), 86400, 3600) AS cooldown_seconds
FROM {{stamped_lines}}
WHERE log_name = 'alerts' AND alert_key <> ''
