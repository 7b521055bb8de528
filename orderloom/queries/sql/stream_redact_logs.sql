SELECT line_id, host, log_name,
    text.regexp_replace('\b(\d{1,3}\.\d{1,3})\.\d{1,3}\.\d{1,3}\b', '\1.x.x', 'g')
        .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;') AS redacted
FROM {{credentials_removed}}
