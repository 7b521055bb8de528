SELECT DISTINCT line_id, host, log_name,
    text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;') AS redacted
FROM {{credentials_removed}}
